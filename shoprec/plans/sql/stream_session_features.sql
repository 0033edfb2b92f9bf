-- needs: accepted
WITH o AS (
  SELECT user_id, item_id, event_type, event_ts,
         lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, item_id, event_type) AS prev
  FROM accepted WHERE event_ts IS NOT NULL
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_ts, item_id, event_type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS session_events,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000.0 AS session_duration,
       count(DISTINCT item_id) AS session_unique_items, count(*) FILTER (WHERE event_type = 'transaction') AS session_purchases
FROM s GROUP BY user_id, sid
