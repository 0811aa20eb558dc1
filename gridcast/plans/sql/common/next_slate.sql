-- needs: stored_games
SELECT league_id, min_s.season AS season, min_s.week AS week
FROM (SELECT league_id, min({'season': season, 'week': week}) AS min_s
      FROM stored_games WHERE event_status = 'Pre-Game' GROUP BY league_id)
