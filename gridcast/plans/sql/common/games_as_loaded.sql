SELECT game_id, league_id, season, week, CAST(substr(date_start, 1, 19) AS TIMESTAMP) AS date_start,
       CASE WHEN team_1.is_at_home THEN team_1.team_id ELSE team_2.team_id END AS home_team,
       CASE WHEN team_1.is_at_home THEN team_2.team_id ELSE team_1.team_id END AS away_team,
       weather.temperature AS temperature, weather.field_conditions AS field_conditions,
       event_status.name AS event_status
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, league_id NULLS FIRST,
        date_start NULLS FIRST, week NULLS FIRST, season NULLS FIRST, event_type NULLS FIRST,
        event_status NULLS FIRST, weather NULLS FIRST, team_1 NULLS FIRST, team_2 NULLS FIRST) AS rn
      FROM game_feed WHERE event_type.event_type_id IS DISTINCT FROM 0)
WHERE rn = 1
