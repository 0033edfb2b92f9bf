-- needs: resolved
SELECT request_id, ts, visitorid, found, n_items, include_metadata, min_confidence FROM resolved
