-- needs: served_once
SELECT request_id, count(*) AS items, avg(confidence_upper - confidence_lower) AS mean_width,
       max(confidence_upper - confidence_lower) AS max_width,
       avg(CASE WHEN confidence_upper - confidence_lower > 0.9 THEN 1.0 ELSE 0.0 END) AS wide_share,
       min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
FROM served_once GROUP BY request_id
