-- needs: u_windows
SELECT * FROM u_windows
