-- needs: wide, stored_games
SELECT w.player_id, g.season, count(*) AS games, avg(CAST(fantasy_points AS DOUBLE)) AS mean_points,
       stddev_samp(CAST(fantasy_points AS DOUBLE)) AS stddev_points, min(fantasy_points) AS min_points,
       max(fantasy_points) AS max_points
FROM wide w JOIN stored_games g USING (game_id)
GROUP BY w.player_id, g.season
HAVING count(*) >= 3
