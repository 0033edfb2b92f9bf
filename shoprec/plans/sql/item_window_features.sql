-- needs: i_windows
SELECT * FROM i_windows
