-- needs: loaded_box
SELECT game_id, team_id, player_id, tackles_total, tackles_defensive, tackles_special_teams, sacks_qb_made, interceptions, fumbles_forced, fumbles_recovered, passes_knocked_down
FROM (SELECT game_id, team_id, line.player.player_id AS player_id, line.tackles_total AS tackles_total, line.tackles_defensive AS tackles_defensive, line.tackles_special_teams AS tackles_special_teams, line.sacks_qb_made AS sacks_qb_made, line.interceptions AS interceptions, line.fumbles_forced AS fumbles_forced, line.fumbles_recovered AS fumbles_recovered, line.passes_knocked_down AS passes_knocked_down,
             row_number() OVER (PARTITION BY game_id, team_id, line.player.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, boxscore.teams.team_1.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_1.players.defence, 1) AS pos,
         UNNEST(boxscore.teams.team_1.players.defence) AS line
  FROM loaded_box
  UNION ALL
  SELECT game_id, 2 AS side, boxscore.teams.team_2.team_id AS team_id,
         generate_subscripts(boxscore.teams.team_2.players.defence, 1) AS pos,
         UNNEST(boxscore.teams.team_2.players.defence) AS line
  FROM loaded_box)
      WHERE team_id IS NOT NULL AND line.player.player_id IS NOT NULL)
WHERE rn = 1
