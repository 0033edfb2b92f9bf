-- needs: u_funnel
SELECT * FROM u_funnel
