-- needs: dated
SELECT sheet_id, name, team, position, salary, game_date, rejected FROM dated
