-- needs: team_games, upcoming
SELECT * FROM team_games WHERE game_id IN (SELECT game_id FROM upcoming)
