-- needs: events_clean, accepted
WITH online AS (
  SELECT DISTINCT CAST(event_ts AS TIMESTAMP) AS event_ts, TRY_CAST(trim(user_id) AS BIGINT) AS visitorid,
         TRY_CAST(trim(item_id) AS BIGINT) AS itemid, event_type AS event
  FROM accepted
  WHERE regexp_full_match(trim(user_id), '[0-9]+') AND regexp_full_match(trim(item_id), '[0-9]+')
)
SELECT event_ts, visitorid, itemid, event, 'export' AS source FROM events_clean
UNION ALL
SELECT o.event_ts, o.visitorid, o.itemid, o.event, 'online' FROM online o
WHERE o.visitorid IS NOT NULL AND o.itemid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM events_clean e WHERE e.event_ts = o.event_ts AND e.visitorid = o.visitorid
                  AND e.itemid = o.itemid AND e.event = o.event)
