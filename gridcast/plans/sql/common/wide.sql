-- needs: offense_keys
SELECT k.game_id, k.team_id, k.player_id,
       pass_attempts, pass_completions, pass_net_yards, pass_long, pass_touchdowns, pass_interceptions,
       rush_attempts, rush_net_yards, rush_long, rush_touchdowns, rush_long_touchdowns,
       receive_attempts, receive_caught, receive_yards, receive_long, receive_touchdowns,
       receive_long_touchdowns, receive_yards_after_catch,
       punt_returns, punt_returns_yards, punt_returns_touchdowns, punt_returns_long, punt_returns_touchdowns_long,
       kick_returns, kick_returns_yards, kick_returns_touchdowns, kick_returns_long, kick_returns_touchdowns_long,
       CAST(0.04 * COALESCE(pass_net_yards, 0) + 4 * COALESCE(pass_touchdowns, 0) - COALESCE(pass_interceptions, 0)
            + 0.1 * COALESCE(rush_net_yards, 0) + 6 * COALESCE(rush_touchdowns, 0) + COALESCE(receive_caught, 0)
            + 0.1 * COALESCE(receive_yards, 0) + 6 * COALESCE(receive_touchdowns, 0)
            + 0.05 * COALESCE(punt_returns_yards, 0) + 6 * COALESCE(punt_returns_touchdowns, 0)
            + 0.05 * COALESCE(kick_returns_yards, 0) + 6 * COALESCE(kick_returns_touchdowns, 0)
            + CASE WHEN pass_net_yards >= 300 THEN 3 ELSE 0 END
            + CASE WHEN rush_net_yards >= 100 THEN 3 ELSE 0 END
            + CASE WHEN receive_yards >= 100 THEN 3 ELSE 0 END AS DECIMAL(18, 2)) AS fantasy_points
FROM offense_keys k
LEFT JOIN passing_stats USING (game_id, team_id, player_id)
LEFT JOIN rushing_stats USING (game_id, team_id, player_id)
LEFT JOIN receiving_stats USING (game_id, team_id, player_id)
LEFT JOIN punt_return_stats USING (game_id, team_id, player_id)
LEFT JOIN kick_return_stats USING (game_id, team_id, player_id)
