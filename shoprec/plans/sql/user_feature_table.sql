-- needs: user_features
SELECT * FROM user_features
