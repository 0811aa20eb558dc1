-- needs: loaded_box
SELECT game_id, team_id, player_id, pass_attempts, pass_completions, pass_net_yards, pass_long, pass_touchdowns, pass_interceptions
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.pass_attempts AS pass_attempts, line.pass_completions AS pass_completions, line.pass_net_yards AS pass_net_yards, line.pass_long AS pass_long, line.pass_touchdowns AS pass_touchdowns, line.pass_interceptions AS pass_interceptions,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.passing, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.passing) AS line
  FROM loaded_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.passing, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.passing) AS line
  FROM loaded_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
