-- needs: wide, stored_games
SELECT w.player_id, w.team_id, g.season, count(*) AS games,
       sum(pass_net_yards) AS pass_net_yards, sum(pass_touchdowns) AS pass_touchdowns,
       sum(rush_net_yards) AS rush_net_yards, sum(rush_touchdowns) AS rush_touchdowns,
       sum(receive_caught) AS receive_caught, sum(receive_yards) AS receive_yards,
       sum(receive_touchdowns) AS receive_touchdowns,
       CAST(sum(fantasy_points) AS DECIMAL(18, 2)) AS fantasy_points
FROM wide w JOIN stored_games g USING (game_id)
GROUP BY w.player_id, w.team_id, g.season
