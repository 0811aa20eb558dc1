-- needs: wide, stored_games
SELECT league_id, season, week, rank, game_id, team_id, player_id, fantasy_points
FROM (SELECT g.league_id, g.season, g.week, w.game_id, w.team_id, w.player_id, w.fantasy_points,
             CAST(row_number() OVER (PARTITION BY g.league_id, g.season, g.week
                                     ORDER BY w.fantasy_points DESC, w.player_id, w.game_id) AS INTEGER) AS rank
      FROM wide w JOIN stored_games g USING (game_id) WHERE g.event_status = 'Final')
WHERE rank <= 5
