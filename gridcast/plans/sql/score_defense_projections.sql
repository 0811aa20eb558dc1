-- needs: scored_defense
SELECT * FROM scored_defense
