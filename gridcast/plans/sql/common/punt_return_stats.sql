-- needs: loaded_box
SELECT game_id, team_id, player_id, punt_returns, punt_returns_yards, punt_returns_touchdowns, punt_returns_long, punt_returns_touchdowns_long
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.punt_returns AS punt_returns, line.punt_returns_yards AS punt_returns_yards, line.punt_returns_touchdowns AS punt_returns_touchdowns, line.punt_returns_long AS punt_returns_long, line.punt_returns_touchdowns_long AS punt_returns_touchdowns_long,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.punt_returns, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.punt_returns) AS line
  FROM loaded_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.punt_returns, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.punt_returns) AS line
  FROM loaded_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
