-- needs: naive_players
SELECT * FROM naive_players
