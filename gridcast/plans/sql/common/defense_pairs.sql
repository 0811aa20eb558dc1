-- needs: salaries, teams, scored_defense
SELECT s.sheet_id, s.league_code, s.name, s.team, s.position, s.salary, s.game_date, t.team_id, d.game_id, d.proj_points
FROM salaries s
JOIN teams t ON trim(s.name) = t.nickname
JOIN leagues l ON l.league_id = t.league_id AND l.league_code = s.league_code
JOIN scored_defense d ON d.team_id = t.team_id
