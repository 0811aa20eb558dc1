-- needs: upcoming
SELECT game_id, team_id, league_id, home_or_away, opp_team_id,
       min(game_id) OVER (PARTITION BY team_id ORDER BY game_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prev_game_id
FROM (SELECT game_id, league_id, home_team AS team_id, 1 AS home_or_away, away_team AS opp_team_id
      FROM (SELECT game_id, league_id, home_team, away_team FROM stored_games WHERE event_status = 'Final'
            UNION ALL SELECT game_id, league_id, home_team, away_team FROM upcoming)
      UNION ALL
      SELECT game_id, league_id, away_team, 0, home_team
      FROM (SELECT game_id, league_id, home_team, away_team FROM stored_games WHERE event_status = 'Final'
            UNION ALL SELECT game_id, league_id, home_team, away_team FROM upcoming))
