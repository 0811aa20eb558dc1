SELECT player_id, stats_ref_id, first_name, middle_name, last_name,
       CASE WHEN birth_date = '' THEN DATE '1990-01-01'
            WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(birth_date AS DATE)
       END AS birth_date,
       position.position_id AS position_id, position.abbreviation AS position_abbreviation,
       CASE WHEN team.is_set THEN team.team_id ELSE -1 END AS current_team_id
FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetched_at, stats_ref_id NULLS FIRST,
        first_name NULLS FIRST, middle_name NULLS FIRST, last_name NULLS FIRST, birth_date NULLS FIRST,
        position NULLS FIRST, team NULLS FIRST) AS rn
      FROM player_feed WHERE position.position_id IN (1, 2, 3, 4, 8, 9))
WHERE rn = 1
