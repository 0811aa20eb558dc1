-- needs: ppp
SELECT * FROM ppp
