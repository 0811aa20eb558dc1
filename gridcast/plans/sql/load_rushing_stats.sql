-- needs: rushing_stats
SELECT * FROM rushing_stats
