-- needs: games_as_loaded
SELECT * FROM games_as_loaded
