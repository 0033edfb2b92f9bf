-- needs: i_activity
SELECT itemid, CAST(0.4 * total_interactions + 0.3 * unique_visitors + 0.3 * total_purchases AS DOUBLE) AS popularity_score FROM i_activity
