-- needs: passing_stats, rushing_stats, receiving_stats, punt_return_stats, kick_return_stats
SELECT game_id, team_id, player_id FROM passing_stats
UNION SELECT game_id, team_id, player_id FROM rushing_stats
UNION SELECT game_id, team_id, player_id FROM receiving_stats
UNION SELECT game_id, team_id, player_id FROM punt_return_stats
UNION SELECT game_id, team_id, player_id FROM kick_return_stats
