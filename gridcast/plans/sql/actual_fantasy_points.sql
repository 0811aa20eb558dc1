-- needs: wide
SELECT game_id, team_id, player_id, fantasy_points FROM wide
