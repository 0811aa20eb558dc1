-- needs: loaded_box
SELECT game_id, team_id, player_id, kick_returns, kick_returns_yards, kick_returns_touchdowns, kick_returns_long, kick_returns_touchdowns_long
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.kick_returns AS kick_returns, line.kick_returns_yards AS kick_returns_yards, line.kick_returns_touchdowns AS kick_returns_touchdowns, line.kick_returns_long AS kick_returns_long, line.kick_returns_touchdowns_long AS kick_returns_touchdowns_long,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.kick_returns, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.kick_returns) AS line
  FROM loaded_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.kick_returns, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.kick_returns) AS line
  FROM loaded_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
