-- needs: offense_keys
SELECT * FROM offense_keys
