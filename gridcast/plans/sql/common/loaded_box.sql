-- needs: stored_games
SELECT game_id, boxscore, rosters
FROM (SELECT b.*, row_number() OVER (PARTITION BY b.game_id ORDER BY b.fetched_at) AS rn
      FROM boxscore_feed b
      WHERE b.boxscore IS NOT NULL
        AND b.game_id IN (SELECT game_id FROM stored_games WHERE event_status = 'Final'))
WHERE rn = 1
