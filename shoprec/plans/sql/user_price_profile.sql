-- needs: u_price
SELECT * FROM u_price
