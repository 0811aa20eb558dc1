SELECT team_id, league_id, abbreviation, location, nickname, full_name, venue_id, venue_name
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY fetched_at, league_id NULLS FIRST,
        abbreviation NULLS FIRST, location NULLS FIRST, nickname NULLS FIRST, full_name NULLS FIRST,
        venue_id NULLS FIRST, venue_name NULLS FIRST) AS rn
      FROM team_feed)
WHERE rn = 1
