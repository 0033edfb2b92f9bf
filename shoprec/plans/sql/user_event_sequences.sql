-- needs: ordered_events
SELECT visitorid, string_agg(event, '->' ORDER BY seq) AS event_sequence, count(*) AS n_events
FROM ordered_events GROUP BY visitorid
