-- needs: served_once, accepted
SELECT CAST(ts AS DATE) AS date, 'served' AS series, count(*) AS count, count(DISTINCT request_id) AS requests,
       avg(score) AS mean_score, avg(confidence_upper - confidence_lower) AS mean_width
FROM served_once GROUP BY 1
UNION ALL
SELECT CAST(event_ts AS DATE), 'event:' || event_type, count(*), NULL, NULL, NULL
FROM accepted WHERE event_ts IS NOT NULL GROUP BY 1, 2
