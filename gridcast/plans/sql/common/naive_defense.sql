-- needs: upcoming_tg, def_values
SELECT up.game_id, up.team_id, avg(v.sacks) AS sacks, avg(v.pass_interceptions) AS pass_interceptions,
       avg(v.pass_touchdowns) AS pass_touchdowns, avg(v.rush_touchdowns) AS rush_touchdowns,
       avg(v.receive_touchdowns) AS receive_touchdowns, avg(v.punt_returns_touchdowns) AS punt_returns_touchdowns,
       avg(v.kick_returns_touchdowns) AS kick_returns_touchdowns
FROM upcoming_tg up JOIN def_values v ON v.team_id = up.team_id AND v.game_id >= up.prev_game_id AND v.game_id < up.game_id
GROUP BY up.game_id, up.team_id
