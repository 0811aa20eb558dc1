-- needs: next_slate
SELECT * FROM next_slate
