-- needs: stored_games
SELECT game_id, home_team AS team_id FROM stored_games WHERE event_status = 'Final'
UNION ALL
SELECT game_id, away_team AS team_id FROM stored_games WHERE event_status = 'Final'
