-- needs: wide, stored_games
SELECT w.team_id, g.season, count(DISTINCT w.game_id) AS games,
       sum(pass_net_yards) AS pass_net_yards, sum(rush_net_yards) AS rush_net_yards,
       sum(receive_yards) AS receive_yards, sum(pass_touchdowns) AS pass_touchdowns,
       sum(rush_touchdowns) AS rush_touchdowns, sum(receive_touchdowns) AS receive_touchdowns,
       CAST(sum(fantasy_points) AS DECIMAL(18, 2)) AS fantasy_points
FROM wide w JOIN stored_games g USING (game_id)
GROUP BY w.team_id, g.season
