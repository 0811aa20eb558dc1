-- needs: next_slate
SELECT g.game_id, g.league_id, g.season, g.week, g.home_team, g.away_team, CAST(g.date_start AS DATE) AS game_day
FROM stored_games g JOIN next_slate s USING (league_id, season, week)
WHERE g.event_status = 'Pre-Game'
