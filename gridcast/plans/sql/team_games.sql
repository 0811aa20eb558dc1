-- needs: team_games
SELECT * FROM team_games
