-- needs: status
SELECT team_id, max(game_id) AS game_id FROM status GROUP BY team_id
