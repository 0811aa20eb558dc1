-- needs: team_games, wide, stored_games
WITH means AS (
  SELECT t.game_id, t.team_id, h.player_id,
         COALESCE(CAST(avg(h.pass_net_yards) AS DECIMAL(24, 6)), 0) AS p, COALESCE(CAST(avg(h.pass_touchdowns) AS DECIMAL(24, 6)), 0) AS td,
         COALESCE(CAST(avg(h.pass_interceptions) AS DECIMAL(24, 6)), 0) AS i, COALESCE(CAST(avg(h.rush_net_yards) AS DECIMAL(24, 6)), 0) AS r,
         COALESCE(CAST(avg(h.rush_touchdowns) AS DECIMAL(24, 6)), 0) AS rtd, COALESCE(CAST(avg(h.receive_caught) AS DECIMAL(24, 6)), 0) AS c,
         COALESCE(CAST(avg(h.receive_yards) AS DECIMAL(24, 6)), 0) AS y, COALESCE(CAST(avg(h.receive_touchdowns) AS DECIMAL(24, 6)), 0) AS ytd,
         COALESCE(CAST(avg(h.punt_returns_yards) AS DECIMAL(24, 6)), 0) AS pr, COALESCE(CAST(avg(h.punt_returns_touchdowns) AS DECIMAL(24, 6)), 0) AS prtd,
         COALESCE(CAST(avg(h.kick_returns_yards) AS DECIMAL(24, 6)), 0) AS kr, COALESCE(CAST(avg(h.kick_returns_touchdowns) AS DECIMAL(24, 6)), 0) AS krtd
  FROM team_games t JOIN wide h ON h.team_id = t.team_id AND h.game_id >= t.prev_game_id AND h.game_id < t.game_id
  GROUP BY t.game_id, t.team_id, h.player_id),
proj AS (
  SELECT game_id, team_id, player_id,
         p * 0.04 + td * 4 - i + r * 0.1 + rtd * 6 + c + y * 0.1 + ytd * 6 + pr * 0.05 + prtd * 6 + kr * 0.05 + krtd * 6
         + CASE WHEN p > 300 THEN 3 ELSE 0 END + CASE WHEN r > 100 THEN 3 ELSE 0 END + CASE WHEN y > 100 THEN 3 ELSE 0 END AS projected
  FROM means)
SELECT g.league_id, count(*) AS rows, CAST(avg(w.fantasy_points - p.projected) AS DOUBLE) AS mean_error,
       CAST(avg(abs(w.fantasy_points - p.projected)) AS DOUBLE) AS mae
FROM proj p JOIN wide w USING (game_id, team_id, player_id)
JOIN stored_games g USING (game_id)
WHERE g.event_status = 'Final'
GROUP BY g.league_id
