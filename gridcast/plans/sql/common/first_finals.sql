SELECT game_id, weather.temperature AS temperature, weather.field_conditions AS field_conditions
FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, league_id NULLS FIRST,
        date_start NULLS FIRST, week NULLS FIRST, season NULLS FIRST, event_type NULLS FIRST,
        event_status NULLS FIRST, weather NULLS FIRST, team_1 NULLS FIRST, team_2 NULLS FIRST) AS rn
      FROM game_feed
      WHERE event_type.event_type_id IS DISTINCT FROM 0 AND event_status.name = 'Final')
WHERE rn = 1
