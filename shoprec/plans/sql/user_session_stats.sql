-- needs: u_session_stats
SELECT * FROM u_session_stats
