-- needs: naive_defense
SELECT game_id, team_id,
       CAST(s + 2 * i + CASE WHEN a = 0 THEN 10 WHEN a <= 6 THEN 7 WHEN a <= 13 THEN 4 WHEN a <= 20 THEN 1
                              WHEN a <= 27 THEN 0 WHEN a <= 34 THEN -1 WHEN a >= 35 THEN -4 END AS DECIMAL(18, 6)) AS proj_points
FROM (SELECT game_id, team_id, CAST(sacks AS DECIMAL(24, 6)) AS s, CAST(pass_interceptions AS DECIMAL(24, 6)) AS i,
             7 * (CAST(pass_touchdowns AS DECIMAL(24, 6)) + CAST(rush_touchdowns AS DECIMAL(24, 6))
                  + CAST(punt_returns_touchdowns AS DECIMAL(24, 6)) + CAST(kick_returns_touchdowns AS DECIMAL(24, 6))) AS a
      FROM naive_defense)
