-- needs: requests_once
WITH b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'inf'::DOUBLE]) AS le)
SELECT make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start, b.le,
       count(*) FILTER (WHERE latency_ms / 1000.0 <= b.le) AS requests
FROM requests_once, b GROUP BY 1, 2
