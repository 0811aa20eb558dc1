-- needs: dated, player_pairs, defense_pairs, upcoming
WITH acc AS (SELECT * FROM dated WHERE NOT rejected),
pc AS (
  SELECT p.sheet_id, p.position, p.salary, p.player_id AS entity_id, p.proj_points
  FROM player_pairs p
  JOIN acc a ON a.sheet_id = p.sheet_id AND a.league_code = p.league_code AND a.name = p.name AND a.team = p.team
   AND a.position = p.position AND a.salary = p.salary AND a.listed_date IS NOT DISTINCT FROM p.game_date
  JOIN upcoming u ON u.game_id = p.game_id AND u.game_day = a.game_date
  WHERE p.proj_points IS NOT NULL AND p.proj_points <> 0),
dc AS (
  SELECT p.sheet_id, p.salary, p.team_id AS entity_id, p.proj_points
  FROM defense_pairs p
  JOIN acc a ON a.sheet_id = p.sheet_id AND a.league_code = p.league_code AND a.name = p.name AND a.team = p.team
   AND a.position = p.position AND a.salary = p.salary AND a.listed_date IS NOT DISTINCT FROM p.game_date
  JOIN upcoming u ON u.game_id = p.game_id AND u.game_day = a.game_date
  WHERE p.proj_points IS NOT NULL AND p.proj_points <> 0),
m AS (
  SELECT sheet_id, 'QB' AS pool, 'all' AS band, 5 AS keep, entity_id, salary, proj_points FROM pc WHERE position = 'QB'
  UNION ALL
  SELECT sheet_id, 'RB', CASE WHEN salary >= 7000 THEN 'high' ELSE 'low' END, 5, entity_id, salary, proj_points
  FROM pc WHERE position = 'RB'
  UNION ALL
  SELECT sheet_id, 'WR', CASE WHEN salary >= 7000 THEN 'high' WHEN salary >= 5000 THEN 'mid' ELSE 'low' END, 8,
         entity_id, salary, proj_points
  FROM pc WHERE position = 'WR'
  UNION ALL
  SELECT sheet_id, 'FLEX', CASE WHEN salary >= 8000 THEN 'high' WHEN salary >= 6000 THEN 'mid' ELSE 'low' END, 10,
         entity_id, salary, proj_points
  FROM pc WHERE position IN ('RB', 'WR')
  UNION ALL
  SELECT sheet_id, 'DST', 'all', 4, entity_id, salary, proj_points FROM dc),
best AS (
  SELECT sheet_id, pool, band, keep, entity_id,
         min({'v': salary / proj_points, 's': salary, 'p': proj_points}) AS b
  FROM m GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sheet_id, pool, band ORDER BY b.v, entity_id) AS rank FROM best)
SELECT sheet_id, pool, band, CAST(rank AS INTEGER) AS rank, entity_id, b.s AS salary,
       CAST(b.p AS DECIMAL(18, 6)) AS proj_points
FROM ranked WHERE rank <= keep
