-- needs: i_zscore
SELECT * FROM i_zscore
