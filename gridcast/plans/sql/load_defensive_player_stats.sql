-- needs: defensive_player_stats
SELECT * FROM defensive_player_stats
