-- needs: naive_players, stored_games
SELECT game_id, team_id, player_id,
       CAST(p * 0.04 + td * 4 - i + r * 0.1 + rtd * 6 + c + y * 0.1 + ytd * 6 + pr * 0.05 + prtd * 6 + kr * 0.05 + krtd * 6
            + CASE WHEN open THEN (CASE WHEN p >= 300 THEN 3 ELSE 0 END) + (CASE WHEN r >= 100 THEN 3 ELSE 0 END)
                                  + (CASE WHEN y >= 100 THEN 3 ELSE 0 END) ELSE 0 END AS DECIMAL(18, 6)) AS proj_points
FROM (SELECT game_id, team_id, player_id,
             CAST(coalesce(pass_net_yards, 0) AS DECIMAL(24, 6)) AS p, CAST(coalesce(pass_touchdowns, 0) AS DECIMAL(24, 6)) AS td,
             CAST(coalesce(pass_interceptions, 0) AS DECIMAL(24, 6)) AS i, CAST(coalesce(rush_net_yards, 0) AS DECIMAL(24, 6)) AS r,
             CAST(coalesce(rush_touchdowns, 0) AS DECIMAL(24, 6)) AS rtd, CAST(coalesce(receive_caught, 0) AS DECIMAL(24, 6)) AS c,
             CAST(coalesce(receive_yards, 0) AS DECIMAL(24, 6)) AS y, CAST(coalesce(receive_touchdowns, 0) AS DECIMAL(24, 6)) AS ytd,
             CAST(coalesce(punt_returns_yards, 0) AS DECIMAL(24, 6)) AS pr, CAST(coalesce(punt_returns_touchdowns, 0) AS DECIMAL(24, 6)) AS prtd,
             CAST(coalesce(kick_returns_yards, 0) AS DECIMAL(24, 6)) AS kr, CAST(coalesce(kick_returns_touchdowns, 0) AS DECIMAL(24, 6)) AS krtd,
             game_id NOT IN (SELECT game_id FROM stored_games WHERE event_status = 'Final') AS open
      FROM naive_players)
