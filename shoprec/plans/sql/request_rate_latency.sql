-- needs: requests_once
WITH w AS (
  SELECT ((epoch_us(ts) // 60000000) - k) * 60000000 AS start_us, latency_ms
  FROM requests_once, range(0, 5) t(k)
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
       count(*) AS requests, count(*) / 300.0 AS rate_per_second, avg(latency_ms) AS mean_latency_ms
FROM w GROUP BY start_us
