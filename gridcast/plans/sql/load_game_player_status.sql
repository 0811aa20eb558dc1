-- needs: status
SELECT * FROM status
