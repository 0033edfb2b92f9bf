-- needs: i_activity
SELECT itemid, total_interactions, unique_visitors, total_purchases FROM i_activity
