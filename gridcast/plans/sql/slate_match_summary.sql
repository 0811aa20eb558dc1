-- needs: dated, player_pairs, defense_pairs
SELECT d.sheet_id, count(*) AS rows, count(*) FILTER (WHERE d.position <> 'DST') AS player_rows,
       count(*) FILTER (WHERE d.position <> 'DST' AND pp.k IS NOT NULL) AS matched_player_rows,
       count(*) FILTER (WHERE d.position = 'DST' AND dp.k IS NOT NULL) AS matched_dst_rows,
       count(*) FILTER (WHERE NOT d.rejected) AS dated_rows
FROM dated d
LEFT JOIN (SELECT DISTINCT sheet_id, league_code, name, team, position, salary, game_date, 1 AS k FROM player_pairs) pp
  ON pp.sheet_id = d.sheet_id AND pp.league_code = d.league_code AND pp.name = d.name AND pp.team = d.team
 AND pp.position = d.position AND pp.salary = d.salary AND pp.game_date IS NOT DISTINCT FROM d.listed_date
LEFT JOIN (SELECT DISTINCT sheet_id, league_code, name, team, position, salary, game_date, 1 AS k FROM defense_pairs) dp
  ON dp.sheet_id = d.sheet_id AND dp.league_code = d.league_code AND dp.name = d.name AND dp.team = d.team
 AND dp.position = d.position AND dp.salary = d.salary AND dp.game_date IS NOT DISTINCT FROM d.listed_date
GROUP BY d.sheet_id
