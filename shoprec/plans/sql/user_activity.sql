-- needs: u_activity
SELECT * FROM u_activity
