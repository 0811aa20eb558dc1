-- needs: wide, stored_games, players
SELECT defense_team_id, season, position, count(DISTINCT game_id) AS games,
       CAST(sum(fantasy_points) AS DECIMAL(18, 2)) AS points_allowed,
       CAST(sum(fantasy_points) AS DOUBLE) / count(DISTINCT game_id) AS avg_points_per_game
FROM (SELECT w.game_id, g.season, w.fantasy_points,
             CASE WHEN w.team_id = g.home_team THEN g.away_team ELSE g.home_team END AS defense_team_id,
             CASE WHEN p.player_id IS NULL THEN 'NA' ELSE p.position_abbreviation END AS position
      FROM wide w JOIN stored_games g USING (game_id)
      LEFT JOIN players p USING (player_id)
      WHERE w.team_id = g.home_team OR w.team_id = g.away_team)
GROUP BY defense_team_id, season, position
