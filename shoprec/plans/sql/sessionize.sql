-- needs: sessions
SELECT visitorid, itemid, event, event_ts, CAST(session_id AS BIGINT) AS session_id FROM sessions
