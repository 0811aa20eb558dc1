WITH r AS (
  SELECT player_id, fetched_at, CASE WHEN team.is_set THEN team.team_id ELSE -1 END AS team_id FROM player_feed),
o AS (
  SELECT *, row_number() OVER w AS n, lag(team_id) OVER w AS prev
  FROM r WINDOW w AS (PARTITION BY player_id ORDER BY fetched_at, team_id NULLS FIRST)),
s AS (SELECT * FROM o WHERE n = 1 OR team_id IS DISTINCT FROM prev)
SELECT player_id, team_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY player_id ORDER BY fetched_at, team_id NULLS FIRST) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY player_id ORDER BY fetched_at, team_id NULLS FIRST) IS NULL AS is_current
FROM s
