SELECT 'team_feed' AS table_name,
       (SELECT count(*) FROM team_feed) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT team_id FROM team_feed)) AS keys,
       (SELECT count(*) FROM team_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM team_feed)) AS exact_copies,
       (SELECT count(*) FROM (SELECT team_id FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM team_feed) GROUP BY team_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'player_feed' AS table_name,
       (SELECT count(*) FROM player_feed) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT player_id FROM player_feed)) AS keys,
       (SELECT count(*) FROM player_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM player_feed)) AS exact_copies,
       (SELECT count(*) FROM (SELECT player_id FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM player_feed) GROUP BY player_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'game_feed' AS table_name,
       (SELECT count(*) FROM game_feed) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT game_id FROM game_feed)) AS keys,
       (SELECT count(*) FROM game_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM game_feed)) AS exact_copies,
       (SELECT count(*) FROM (SELECT game_id FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM game_feed) GROUP BY game_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'boxscore_feed' AS table_name,
       (SELECT count(*) FROM boxscore_feed) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT game_id FROM boxscore_feed)) AS keys,
       (SELECT count(*) FROM boxscore_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM boxscore_feed)) AS exact_copies,
       (SELECT count(*) FROM (SELECT game_id FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM boxscore_feed) GROUP BY game_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'salary_sheet' AS table_name,
       (SELECT count(*) FROM salary_sheet) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT sheet_id, name, team, position FROM salary_sheet)) AS keys,
       (SELECT count(*) FROM salary_sheet) - (SELECT count(*) FROM (SELECT DISTINCT * FROM salary_sheet)) AS exact_copies,
       (SELECT count(*) FROM (SELECT sheet_id, name, team, position FROM (SELECT DISTINCT * EXCLUDE (uploaded_at) FROM salary_sheet) GROUP BY sheet_id, name, team, position HAVING count(*) >= 2)) AS conflicting_keys
