WITH rows AS (SELECT * FROM game_feed WHERE event_type.event_type_id IS DISTINCT FROM 0),
ff AS (SELECT game_id, min(fetched_at) AS first_final_at FROM rows WHERE event_status.name = 'Final' GROUP BY game_id),
fr AS (SELECT game_id, league_id, CAST(date_start AS TIMESTAMPTZ) AS start_utc
       FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, league_id NULLS FIRST,
               date_start NULLS FIRST, week NULLS FIRST, season NULLS FIRST, event_type NULLS FIRST,
               event_status NULLS FIRST, weather NULLS FIRST, team_1 NULLS FIRST, team_2 NULLS FIRST) AS rn FROM rows)
       WHERE rn = 1)
SELECT game_id, league_id, start_utc, first_final_at,
       (epoch_us(first_final_at) - epoch_us(start_utc)) / 3.6e9 AS delay_hours
FROM fr JOIN ff USING (game_id)
WHERE epoch_us(first_final_at) - epoch_us(start_utc) > 604800000000
