-- needs: punt_return_stats
SELECT * FROM punt_return_stats
