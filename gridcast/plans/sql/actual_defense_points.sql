-- needs: defense_stats, defensive_player_stats
SELECT game_id, team_id, sacks, points_allowed,
       CAST(sacks + 2 * COALESCE(pass_interceptions, 0)
            + CASE WHEN points_allowed = 0 THEN 10 WHEN points_allowed <= 6 THEN 7 WHEN points_allowed <= 13 THEN 4
                   WHEN points_allowed <= 20 THEN 1 WHEN points_allowed <= 27 THEN 0 WHEN points_allowed <= 34 THEN -1
                   WHEN points_allowed >= 35 THEN -4 END AS INTEGER) AS points
FROM (SELECT d.game_id, d.team_id, d.pass_interceptions,
             CAST(COALESCE(s.sacks, 0) AS BIGINT) AS sacks,
             CAST(7 * (COALESCE(d.pass_touchdowns, 0) + COALESCE(d.rush_touchdowns, 0)
                       + COALESCE(d.punt_returns_touchdowns, 0) + COALESCE(d.kick_returns_touchdowns, 0)) AS INTEGER) AS points_allowed
      FROM defense_stats d
      LEFT JOIN (SELECT game_id, team_id, sum(sacks_qb_made) AS sacks FROM defensive_player_stats GROUP BY ALL) s
      USING (game_id, team_id))
