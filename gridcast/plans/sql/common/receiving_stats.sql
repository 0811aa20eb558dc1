-- needs: loaded_box
SELECT game_id, team_id, player_id, receive_attempts, receive_caught, receive_yards, receive_long, receive_touchdowns, receive_long_touchdowns, receive_yards_after_catch
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.receive_attempts AS receive_attempts, line.receive_caught AS receive_caught, line.receive_yards AS receive_yards, line.receive_long AS receive_long, line.receive_touchdowns AS receive_touchdowns, line.receive_long_touchdowns AS receive_long_touchdowns, line.receive_yards_after_catch AS receive_yards_after_catch,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.receiving, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.receiving) AS line
  FROM loaded_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.receiving, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.receiving) AS line
  FROM loaded_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
