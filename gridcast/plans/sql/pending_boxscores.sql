-- needs: stored_games
SELECT game_id, league_id, season FROM stored_games
WHERE event_status = 'Final'
  AND game_id NOT IN (SELECT game_id FROM boxscore_feed WHERE boxscore IS NOT NULL)
