-- needs: interactions
SELECT visitorid, itemid,
       dense_rank() OVER (ORDER BY visitorid) - 1 AS user_index,
       dense_rank() OVER (ORDER BY itemid) - 1 AS item_index,
       interaction_value AS value
FROM interactions
