-- needs: stored_games
SELECT * FROM stored_games
