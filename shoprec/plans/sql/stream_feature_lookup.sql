-- needs: requests_once, user_features
SELECT r.request_id, r.visitorid, u.visitorid IS NOT NULL AS found, u.total_events, u.last_activity, u.view_to_cart_rate, u.category_diversity
FROM (SELECT request_id, CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END AS visitorid FROM requests_once) r
LEFT JOIN user_features u ON u.visitorid = r.visitorid
