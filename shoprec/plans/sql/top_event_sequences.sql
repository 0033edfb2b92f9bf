-- needs: ordered_events
SELECT CAST(row_number() OVER (ORDER BY visitors DESC, event_sequence ASC) AS INTEGER) AS rank, event_sequence, visitors FROM (
  SELECT event_sequence, count(*) AS visitors FROM (
    SELECT visitorid, string_agg(event, '->' ORDER BY seq) AS event_sequence FROM ordered_events GROUP BY visitorid
  ) GROUP BY event_sequence ORDER BY visitors DESC, event_sequence ASC LIMIT 10
)
