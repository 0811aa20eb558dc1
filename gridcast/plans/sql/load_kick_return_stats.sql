-- needs: kick_return_stats
SELECT * FROM kick_return_stats
