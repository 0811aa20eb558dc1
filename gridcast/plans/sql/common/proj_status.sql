-- needs: status, latest_game, upcoming_tg, players
SELECT c.* FROM (
  SELECT up.game_id, up.team_id, s.player_id, s.is_starter, s.is_inactive
  FROM upcoming_tg up JOIN latest_game l ON l.team_id = up.team_id
  JOIN status s ON s.game_id = l.game_id AND s.team_id = up.team_id) c
UNION ALL
SELECT DISTINCT up.game_id, up.team_id, s.player_id, false, true
FROM upcoming_tg up JOIN status s ON s.team_id = up.team_id AND s.game_id >= up.prev_game_id AND s.game_id < up.game_id
WHERE s.player_id IN (SELECT player_id FROM players)
  AND NOT EXISTS (SELECT 1 FROM upcoming_tg u2 JOIN latest_game l2 ON l2.team_id = u2.team_id
                  JOIN status s2 ON s2.game_id = l2.game_id AND s2.team_id = u2.team_id
                  WHERE u2.game_id = up.game_id AND u2.team_id = up.team_id AND s2.player_id = s.player_id)
