-- needs: defense_stats, defensive_player_stats
SELECT d.game_id, d.team_id, COALESCE(s.sacks, 0) AS sacks, d.pass_interceptions, d.pass_touchdowns,
       d.rush_touchdowns, d.receive_touchdowns, d.punt_returns_touchdowns, d.kick_returns_touchdowns
FROM defense_stats d
LEFT JOIN (SELECT game_id, team_id, sum(sacks_qb_made) AS sacks FROM defensive_player_stats GROUP BY ALL) s
USING (game_id, team_id)
