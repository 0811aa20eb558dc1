-- needs: defense_pairs
SELECT * EXCLUDE (league_code) FROM defense_pairs
