-- needs: loaded_box
SELECT game_id, team_id, player_id, rush_attempts, rush_net_yards, rush_long, rush_touchdowns, rush_long_touchdowns
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.rush_attempts AS rush_attempts, line.rush_net_yards AS rush_net_yards, line.rush_long AS rush_long, line.rush_touchdowns AS rush_touchdowns, line.rush_long_touchdowns AS rush_long_touchdowns,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.rushing, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.rushing) AS line
  FROM loaded_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.rushing, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.rushing) AS line
  FROM loaded_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
