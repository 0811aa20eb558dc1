-- needs: player_pairs
SELECT * EXCLUDE (league_code) FROM player_pairs
