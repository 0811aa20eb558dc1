WITH latest AS (
SELECT game_id, max(fetched_at) AS fetched_at FROM boxscore_feed WHERE boxscore IS NOT NULL GROUP BY game_id
),
latest_box AS (
SELECT b.game_id, b.fetched_at, b.boxscore, b.rosters FROM boxscore_feed b JOIN latest l USING (game_id, fetched_at)
WHERE b.boxscore IS NOT NULL
),
passing_stats AS (
SELECT game_id, team_id, player_id, pass_attempts, pass_completions, pass_net_yards, pass_long, pass_touchdowns, pass_interceptions
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.pass_attempts AS pass_attempts, line.pass_completions AS pass_completions, line.pass_net_yards AS pass_net_yards, line.pass_long AS pass_long, line.pass_touchdowns AS pass_touchdowns, line.pass_interceptions AS pass_interceptions,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.passing, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.passing) AS line
  FROM latest_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.passing, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.passing) AS line
  FROM latest_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
),
rushing_stats AS (
SELECT game_id, team_id, player_id, rush_attempts, rush_net_yards, rush_long, rush_touchdowns, rush_long_touchdowns
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.rush_attempts AS rush_attempts, line.rush_net_yards AS rush_net_yards, line.rush_long AS rush_long, line.rush_touchdowns AS rush_touchdowns, line.rush_long_touchdowns AS rush_long_touchdowns,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.rushing, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.rushing) AS line
  FROM latest_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.rushing, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.rushing) AS line
  FROM latest_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
),
receiving_stats AS (
SELECT game_id, team_id, player_id, receive_attempts, receive_caught, receive_yards, receive_long, receive_touchdowns, receive_long_touchdowns, receive_yards_after_catch
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.receive_attempts AS receive_attempts, line.receive_caught AS receive_caught, line.receive_yards AS receive_yards, line.receive_long AS receive_long, line.receive_touchdowns AS receive_touchdowns, line.receive_long_touchdowns AS receive_long_touchdowns, line.receive_yards_after_catch AS receive_yards_after_catch,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.receiving, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.receiving) AS line
  FROM latest_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.receiving, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.receiving) AS line
  FROM latest_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
),
punt_return_stats AS (
SELECT game_id, team_id, player_id, punt_returns, punt_returns_yards, punt_returns_touchdowns, punt_returns_long, punt_returns_touchdowns_long
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.punt_returns AS punt_returns, line.punt_returns_yards AS punt_returns_yards, line.punt_returns_touchdowns AS punt_returns_touchdowns, line.punt_returns_long AS punt_returns_long, line.punt_returns_touchdowns_long AS punt_returns_touchdowns_long,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.punt_returns, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.punt_returns) AS line
  FROM latest_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.punt_returns, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.punt_returns) AS line
  FROM latest_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
),
kick_return_stats AS (
SELECT game_id, team_id, player_id, kick_returns, kick_returns_yards, kick_returns_touchdowns, kick_returns_long, kick_returns_touchdowns_long
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.kick_returns AS kick_returns, line.kick_returns_yards AS kick_returns_yards, line.kick_returns_touchdowns AS kick_returns_touchdowns, line.kick_returns_long AS kick_returns_long, line.kick_returns_touchdowns_long AS kick_returns_touchdowns_long,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.kick_returns, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.kick_returns) AS line
  FROM latest_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.kick_returns, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.kick_returns) AS line
  FROM latest_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
),
offense_keys AS (
SELECT game_id, team_id, player_id FROM passing_stats
UNION SELECT game_id, team_id, player_id FROM rushing_stats
UNION SELECT game_id, team_id, player_id FROM receiving_stats
UNION SELECT game_id, team_id, player_id FROM punt_return_stats
UNION SELECT game_id, team_id, player_id FROM kick_return_stats
),
wide AS (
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
)
SELECT game_id, team_id, player_id, fantasy_points, l.fetched_at AS as_of
FROM wide JOIN latest l USING (game_id)
