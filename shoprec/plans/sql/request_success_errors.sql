-- needs: requests_once
WITH w AS (
  SELECT (epoch_us(ts) // 300000000) * 300000000 AS start_us, count(*) AS requests,
         count(*) FILTER (WHERE status = 200) AS successes, count(*) FILTER (WHERE status >= 500) AS errors
  FROM requests_once GROUP BY 1
)
SELECT make_timestamp(start_us) AS window_start, requests, successes, successes / requests::DOUBLE AS success_share, errors,
       CAST(sum(errors) OVER (ORDER BY start_us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_errors
FROM w
