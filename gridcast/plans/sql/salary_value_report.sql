-- needs: salaries, wide, players, teams, stored_games
SELECT s.sheet_id, w.player_id, w.game_id, s.salary, w.fantasy_points,
       CAST(w.fantasy_points AS DOUBLE) * 1000 / s.salary AS points_per_1000
FROM salaries s
JOIN (SELECT w.*, replace(lower(p.first_name || ' ' || p.last_name), '.', '') AS nk, t.abbreviation,
             CAST(g.date_start AS DATE) AS day
      FROM wide w JOIN players p USING (player_id) JOIN teams t ON t.team_id = w.team_id
      JOIN stored_games g ON g.game_id = w.game_id AND g.event_status = 'Final') w
  ON replace(lower(s.name), '.', '') = w.nk AND upper(s.team) = w.abbreviation AND s.game_date = w.day
WHERE s.game_date IS NOT NULL AND s.position <> 'DST'
