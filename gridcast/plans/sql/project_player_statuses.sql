-- needs: status, latest_game, team_games, upcoming, players
WITH up AS (SELECT tg.* FROM team_games tg WHERE tg.game_id IN (SELECT game_id FROM upcoming)),
copied AS (
  SELECT up.game_id, up.team_id, s.player_id, s.is_starter, s.is_inactive
  FROM up JOIN latest_game l ON l.team_id = up.team_id
  JOIN status s ON s.game_id = l.game_id AND s.team_id = up.team_id)
SELECT * FROM copied
UNION ALL
SELECT DISTINCT up.game_id, up.team_id, s.player_id, false, true
FROM up JOIN status s ON s.team_id = up.team_id AND s.game_id >= up.prev_game_id AND s.game_id < up.game_id
WHERE s.player_id IN (SELECT player_id FROM players)
  AND NOT EXISTS (SELECT 1 FROM copied c WHERE c.game_id = up.game_id AND c.team_id = up.team_id
                  AND c.player_id = s.player_id)
