-- needs: events_clean, served_once, props_all
WITH bought AS (SELECT DISTINCT visitorid, itemid, event_ts, transactionid FROM events_clean WHERE event_type = 3),
credited AS (
  SELECT b.visitorid, b.itemid, b.event_ts, b.transactionid, s.request_id, s.rank, s.model_version
  FROM bought b LEFT JOIN served_once s
    ON s.visitorid = b.visitorid AND s.itemid = b.itemid
   AND epoch_us(s.ts) <= epoch_us(b.event_ts) AND epoch_us(b.event_ts) < epoch_us(s.ts) + 86400000000
  QUALIFY row_number() OVER (
    PARTITION BY b.visitorid, b.itemid, b.event_ts, b.transactionid ORDER BY s.ts DESC, s.request_id, s.rank) = 1
),
prices AS (
  SELECT itemid, "timestamp" * 1000 AS since, trim(max(value)) AS value
  FROM props_all WHERE property = 'price' AND value IS NOT NULL GROUP BY itemid, "timestamp"
)
SELECT c.visitorid, c.itemid, c.event_ts, c.transactionid,
       CASE WHEN regexp_full_match(p.value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(p.value AS DOUBLE) END AS price,
       c.request_id, c.rank, c.model_version
FROM (SELECT *, epoch_us(event_ts) AS at FROM credited) c ASOF LEFT JOIN prices p ON c.itemid = p.itemid AND c.at >= p.since
