-- needs: status, stored_games
SELECT s.player_id, s.team_id, g.season, count(*) AS games_listed,
       count(*) FILTER (WHERE is_starter) AS games_started, count(*) FILTER (WHERE is_inactive) AS games_inactive,
       CAST(count(*) FILTER (WHERE is_starter) AS DOUBLE) / count(*) AS start_rate
FROM status s JOIN stored_games g USING (game_id)
GROUP BY s.player_id, s.team_id, g.season
