-- needs: salaries, player_pairs, defense_pairs, upcoming
SELECT s.sheet_id, s.league_code, s.name, s.team, s.position, s.salary, s.game_date AS listed_date,
       COALESCE(s.game_date, pd.d, dd.d) AS game_date, COALESCE(s.game_date, pd.d, dd.d) IS NULL AS rejected
FROM salaries s
LEFT JOIN (SELECT sheet_id, league_code, name, team, position, salary, min(u.game_day) AS d
           FROM player_pairs JOIN upcoming u USING (game_id) WHERE game_date IS NULL GROUP BY ALL) pd
  USING (sheet_id, league_code, name, team, position, salary)
LEFT JOIN (SELECT sheet_id, league_code, name, team, position, salary, min(u.game_day) AS d
           FROM defense_pairs JOIN upcoming u USING (game_id) WHERE game_date IS NULL GROUP BY ALL) dd
  USING (sheet_id, league_code, name, team, position, salary)
