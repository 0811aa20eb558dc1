WITH counts AS (
  SELECT 'boxscore_feed' AS source_table, 'empty_response' AS reason, count(*) FILTER (WHERE boxscore IS NULL) AS rows FROM boxscore_feed
  UNION ALL
  SELECT 'boxscore_feed', 'null_line_player', sum(n) FROM (
    SELECT len(list_filter(COALESCE(boxscore.teams.team_1.players.passing, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_1.players.rushing, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_1.players.receiving, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_1.players.punt_returns, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_1.players.kick_returns, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_1.players.defence, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_2.players.passing, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_2.players.rushing, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_2.players.receiving, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_2.players.punt_returns, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_2.players.kick_returns, []), lambda x: x.player.player_id IS NULL))
         + len(list_filter(COALESCE(boxscore.teams.team_2.players.defence, []), lambda x: x.player.player_id IS NULL)) AS n
    FROM boxscore_feed)
  UNION ALL
  SELECT 'boxscore_feed', 'null_roster_player', sum(
      len(list_filter(COALESCE(rosters.teams.team_1.roster, []), lambda x: x.player_id IS NULL))
    + len(list_filter(COALESCE(rosters.teams.team_2.roster, []), lambda x: x.player_id IS NULL))) FROM boxscore_feed
  UNION ALL
  SELECT 'player_feed', 'bad_birth_date', count(*) FILTER (WHERE birth_date IS NOT NULL AND birth_date <> ''
      AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(birth_date AS DATE) IS NULL))
  FROM player_feed
  UNION ALL
  SELECT 'player_feed', 'null_position', count(*) FILTER (WHERE position.position_id IS NULL) FROM player_feed
  UNION ALL
  SELECT 'game_feed', 'null_event_type', count(*) FILTER (WHERE event_type.event_type_id IS NULL) FROM game_feed
  UNION ALL
  SELECT 'salary_sheet', 'null_salary', count(*) FILTER (WHERE salary IS NULL) FROM salary_sheet)
SELECT source_table, reason, CAST(rows AS BIGINT) AS rows FROM counts WHERE rows > 0
