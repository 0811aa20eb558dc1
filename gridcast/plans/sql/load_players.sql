-- needs: players
SELECT * FROM players
