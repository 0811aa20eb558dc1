-- needs: games_as_loaded, first_finals
SELECT g.game_id, g.league_id, g.season, g.week, g.date_start, g.home_team, g.away_team,
       CASE WHEN upd THEN f.temperature ELSE g.temperature END AS temperature,
       CASE WHEN upd THEN f.field_conditions ELSE g.field_conditions END AS field_conditions,
       CASE WHEN upd THEN 'Final' ELSE g.event_status END AS event_status
FROM (SELECT g.*, f.game_id IS NOT NULL AND g.event_status IS DISTINCT FROM 'Final' AS upd, f.game_id AS fid
      FROM games_as_loaded g LEFT JOIN first_finals f USING (game_id)) g
LEFT JOIN first_finals f ON f.game_id = g.fid
