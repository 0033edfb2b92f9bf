-- needs: session_feats
SELECT visitorid, CAST(session_id AS BIGINT) AS session_id, session_events, session_duration, session_unique_items, session_purchases FROM session_feats
