-- needs: scored_players, players, teams
SELECT s.player_id, s.game_id, s.proj_points, lower(p.first_name || ' ' || p.last_name) AS name,
       t.abbreviation, t.league_id
FROM scored_players s JOIN players p USING (player_id)
LEFT JOIN teams t ON t.team_id = p.current_team_id
