-- needs: stored_games
WITH pending AS (
  SELECT game_id, league_id, date_start FROM stored_games
  WHERE event_status = 'Final' AND game_id NOT IN (SELECT game_id FROM boxscore_feed WHERE boxscore IS NOT NULL))
SELECT p.league_id, count(*) AS pending, min(p.date_start) AS oldest_start,
       CAST(COALESCE(sum(e.n), 0) AS BIGINT) AS empty_responses
FROM pending p
LEFT JOIN (SELECT game_id, count(*) AS n FROM boxscore_feed WHERE boxscore IS NULL GROUP BY game_id) e USING (game_id)
GROUP BY p.league_id
