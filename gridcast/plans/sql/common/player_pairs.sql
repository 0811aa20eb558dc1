-- needs: salaries, ppp
SELECT s.sheet_id, s.league_code, s.name, s.team, s.position, s.salary, s.game_date, p.player_id, p.game_id, p.proj_points
FROM salaries s
JOIN ppp p ON replace(lower(s.name), '.', '') = replace(p.name, '.', '') AND upper(s.team) = p.abbreviation
JOIN leagues l ON l.league_id = p.league_id AND l.league_code = s.league_code
