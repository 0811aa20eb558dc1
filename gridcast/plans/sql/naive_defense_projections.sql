-- needs: naive_defense
SELECT * FROM naive_defense
