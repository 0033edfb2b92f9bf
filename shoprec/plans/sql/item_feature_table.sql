-- needs: item_features
SELECT * FROM item_features
