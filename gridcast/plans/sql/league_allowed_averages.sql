-- needs: defense_stats, stored_games
SELECT g.league_id, g.season, count(*) AS team_games, avg(pass_net_yards) AS avg_pass_net_yards,
       avg(rush_net_yards) AS avg_rush_net_yards, avg(receive_yards) AS avg_receive_yards,
       avg(pass_touchdowns) AS avg_pass_touchdowns, avg(rush_touchdowns) AS avg_rush_touchdowns,
       avg(receive_touchdowns) AS avg_receive_touchdowns
FROM defense_stats d JOIN stored_games g USING (game_id)
WHERE g.event_status = 'Final'
GROUP BY g.league_id, g.season
