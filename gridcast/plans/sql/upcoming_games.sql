-- needs: upcoming
SELECT * FROM upcoming
