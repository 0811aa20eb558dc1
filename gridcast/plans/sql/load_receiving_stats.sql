-- needs: receiving_stats
SELECT * FROM receiving_stats
