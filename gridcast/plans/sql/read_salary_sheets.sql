-- needs: salaries
SELECT * FROM salaries
