-- needs: passing_stats
SELECT * FROM passing_stats
