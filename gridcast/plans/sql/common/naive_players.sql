-- needs: upcoming_tg, wide, proj_status
SELECT up.game_id, up.team_id, w.player_id,
       avg(w.pass_net_yards) AS pass_net_yards, avg(w.pass_touchdowns) AS pass_touchdowns,
       avg(w.pass_interceptions) AS pass_interceptions, avg(w.rush_net_yards) AS rush_net_yards,
       avg(w.rush_touchdowns) AS rush_touchdowns, avg(w.receive_caught) AS receive_caught,
       avg(w.receive_yards) AS receive_yards, avg(w.receive_touchdowns) AS receive_touchdowns,
       avg(w.punt_returns_yards) AS punt_returns_yards, avg(w.punt_returns_touchdowns) AS punt_returns_touchdowns,
       avg(w.kick_returns_yards) AS kick_returns_yards, avg(w.kick_returns_touchdowns) AS kick_returns_touchdowns
FROM upcoming_tg up JOIN wide w ON w.team_id = up.team_id AND w.game_id >= up.prev_game_id AND w.game_id < up.game_id
WHERE NOT EXISTS (SELECT 1 FROM proj_status p WHERE p.game_id = up.game_id AND p.team_id = up.team_id
                  AND p.player_id = w.player_id AND p.is_inactive)
GROUP BY up.game_id, up.team_id, w.player_id
