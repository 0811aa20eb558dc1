-- needs: wide
SELECT * EXCLUDE (fantasy_points) FROM wide
