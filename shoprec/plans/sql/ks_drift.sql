-- needs: ks
SELECT * FROM ks
