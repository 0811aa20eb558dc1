-- needs: wide, stored_games
SELECT d.game_id, d.team_id,
       sum(pass_attempts) AS pass_attempts, sum(pass_completions) AS pass_completions,
       sum(pass_net_yards) AS pass_net_yards, max(pass_long) AS pass_long,
       sum(pass_touchdowns) AS pass_touchdowns, sum(pass_interceptions) AS pass_interceptions,
       sum(rush_attempts) AS rush_attempts, sum(rush_net_yards) AS rush_net_yards, max(rush_long) AS rush_long,
       sum(rush_touchdowns) AS rush_touchdowns, max(rush_long_touchdowns) AS rush_long_touchdowns,
       sum(receive_attempts) AS receive_attempts, sum(receive_caught) AS receive_caught,
       sum(receive_yards) AS receive_yards, max(receive_long) AS receive_long,
       sum(receive_touchdowns) AS receive_touchdowns, max(receive_long_touchdowns) AS receive_long_touchdowns,
       sum(receive_yards_after_catch) AS receive_yards_after_catch,
       sum(punt_returns) AS punt_returns, sum(punt_returns_yards) AS punt_returns_yards,
       sum(punt_returns_touchdowns) AS punt_returns_touchdowns, max(punt_returns_long) AS punt_returns_long,
       max(punt_returns_touchdowns_long) AS punt_returns_touchdowns_long,
       sum(kick_returns) AS kick_returns, sum(kick_returns_yards) AS kick_returns_yards,
       sum(kick_returns_touchdowns) AS kick_returns_touchdowns, max(kick_returns_long) AS kick_returns_long,
       max(kick_returns_touchdowns_long) AS kick_returns_touchdowns_long
FROM (SELECT game_id, home_team AS team_id, away_team AS opp FROM stored_games WHERE event_status = 'Final'
      UNION ALL
      SELECT game_id, away_team, home_team FROM stored_games WHERE event_status = 'Final') d
LEFT JOIN wide w ON w.game_id = d.game_id AND w.team_id = d.opp
GROUP BY d.game_id, d.team_id
