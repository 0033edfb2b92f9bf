-- needs: events_clean, served_once, props_all
WITH s AS (SELECT * REPLACE (min(ts) OVER (PARTITION BY request_id) AS ts) FROM served_once),
cut AS (
  SELECT quantile_cont(epoch_us(ts)::DOUBLE, 0.8) AS micros FROM s
),
v AS (SELECT itemid, "timestamp" * 1000 AS since, property, max(value) AS value FROM props_all WHERE value IS NOT NULL GROUP BY ALL)
SELECT s.request_id, s.rank, s.ts, s.visitorid, s.itemid,
       (SELECT count(*) FROM events_clean e WHERE e.visitorid = s.visitorid AND epoch_us(e.event_ts) < epoch_us(s.ts)) AS total_events,
       (SELECT count(*) FROM events_clean e WHERE e.visitorid = s.visitorid AND epoch_us(e.event_ts) < epoch_us(s.ts) AND e.event_type = 3) AS total_purchases,
       (SELECT 0.4 * count(*)::DOUBLE + 0.3 * count(DISTINCT e.visitorid)::DOUBLE + 0.3 * (count(*) FILTER (WHERE e.event_type = 3))::DOUBLE
        FROM events_clean e WHERE e.itemid = s.itemid AND epoch_us(e.event_ts) < epoch_us(s.ts)) AS popularity_score,
       (SELECT CASE WHEN regexp_full_match(trim(arg_max(v.value, v.since)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(arg_max(v.value, v.since)) AS DOUBLE) END
        FROM v WHERE v.itemid = s.itemid AND v.property = 'price' AND v.since <= epoch_us(s.ts)) AS price,
       (SELECT CASE WHEN regexp_full_match(trim(arg_max(v.value, v.since)), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(arg_max(v.value, v.since)), '\.0+$', '') AS BIGINT) END
        FROM v WHERE v.itemid = s.itemid AND v.property = 'categoryid' AND v.since <= epoch_us(s.ts)) AS categoryid,
       CAST(coalesce((SELECT max(coalesce(e.event_type, 0)) FROM events_clean e WHERE e.visitorid = s.visitorid AND e.itemid = s.itemid
         AND epoch_us(e.event_ts) >= epoch_us(s.ts) AND epoch_us(e.event_ts) < epoch_us(s.ts) + 86400000000), 0) AS DOUBLE) AS actual_score,
       epoch_us(s.ts) > floor((SELECT micros FROM cut)) AS is_validation
FROM s
