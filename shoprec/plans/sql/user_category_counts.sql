-- needs: user_cat_counts
SELECT visitorid, categoryid, events FROM user_cat_counts
