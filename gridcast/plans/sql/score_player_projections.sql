-- needs: scored_players
SELECT * FROM scored_players
