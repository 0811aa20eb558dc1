-- needs: upcoming_tg, receiving_stats, players
SELECT game_id, team_id, player_id, yards,
       CAST(row_number() OVER (PARTITION BY game_id, team_id ORDER BY yards DESC, player_id) AS INTEGER) AS depth
FROM (SELECT up.game_id, up.team_id, r.player_id, CAST(sum(COALESCE(r.receive_yards, 0)) AS BIGINT) AS yards
      FROM upcoming_tg up
      JOIN receiving_stats r ON r.team_id = up.team_id AND r.game_id >= up.prev_game_id AND r.game_id < up.game_id
      WHERE r.player_id IN (SELECT player_id FROM players WHERE position_abbreviation IN ('WR', 'SB'))
      GROUP BY up.game_id, up.team_id, r.player_id)
