-- needs: teams
SELECT * FROM teams
