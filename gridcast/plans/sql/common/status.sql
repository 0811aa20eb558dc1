-- needs: rosters, team_games, wide
SELECT game_id, team_id, player_id, is_starter, is_inactive FROM rosters
UNION ALL
SELECT DISTINCT tg.game_id, tg.team_id, w.player_id, false, true
FROM team_games tg
JOIN wide w ON w.team_id = tg.team_id AND w.game_id >= tg.prev_game_id AND w.game_id < tg.game_id
WHERE tg.game_id IN (SELECT game_id FROM loaded_box)
  AND NOT EXISTS (SELECT 1 FROM rosters r
                  WHERE r.game_id = tg.game_id AND r.team_id = tg.team_id AND r.player_id = w.player_id)
