-- needs: cand_list, user_features, item_features
SELECT c.request_id, c.itemid,
       CASE WHEN u.visitorid IS NULL THEN 0.5 ELSE CAST(u.total_events AS DOUBLE) END AS user_activity,
       CASE WHEN u.visitorid IS NULL THEN 10.0 ELSE u.avg_session_duration END AS avg_session_length,
       CASE WHEN i.itemid IS NULL THEN 0.5 ELSE i.popularity_score END AS popularity,
       CASE WHEN i.itemid IS NULL THEN 50.0 ELSE i.price END AS price,
       CASE WHEN i.itemid IS NULL THEN 1 ELSE i.categoryid END AS category_id
FROM cand_list c
LEFT JOIN user_features u ON u.visitorid = c.visitorid
LEFT JOIN item_features i ON i.itemid = c.itemid
