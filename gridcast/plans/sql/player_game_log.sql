-- needs: wide, stored_games, status
SELECT w.game_id, w.team_id, w.player_id, g.season, g.week, CAST(g.date_start AS DATE) AS game_day,
       CASE WHEN w.team_id = g.home_team THEN g.away_team WHEN w.team_id = g.away_team THEN g.home_team END AS opp_team_id,
       CASE WHEN w.team_id = g.home_team THEN 1 WHEN w.team_id = g.away_team THEN 0 END AS home_or_away,
       s.is_starter, s.is_inactive, w.fantasy_points
FROM wide w LEFT JOIN stored_games g USING (game_id)
LEFT JOIN status s ON s.game_id = w.game_id AND s.team_id = w.team_id AND s.player_id = w.player_id
