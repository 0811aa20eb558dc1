-- needs: loaded_box
SELECT game_id, team_id, player_id, is_starter, is_inactive
FROM (SELECT game_id, team_id, e.player_id AS player_id, e.is_starter AS is_starter, e.is_inactive AS is_inactive,
             row_number() OVER (PARTITION BY game_id, team_id, e.player_id ORDER BY side, pos) AS rn
      FROM (
  SELECT game_id, 1 AS side, rosters.teams.team_1.team_id AS team_id,
         generate_subscripts(rosters.teams.team_1.roster, 1) AS pos, UNNEST(rosters.teams.team_1.roster) AS e
  FROM loaded_box
  UNION ALL
  SELECT game_id, 2 AS side, rosters.teams.team_2.team_id AS team_id,
         generate_subscripts(rosters.teams.team_2.roster, 1) AS pos, UNNEST(rosters.teams.team_2.roster) AS e
  FROM loaded_box)
      WHERE e.player_id IS NOT NULL)
WHERE rn = 1
