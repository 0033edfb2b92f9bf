-- needs: served_actuals
WITH r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY actual DESC) AS irank FROM served_actuals),
per AS (
  SELECT model_version, request_id,
         CASE WHEN count(*) FILTER (WHERE actual > 0) > 0 THEN sum(actual / log2(rank + 1)) / sum(actual / log2(irank + 1)) END AS ndcg,
         count(*) AS n, sum(confidence_upper - confidence_lower) AS w,
         count(*) FILTER (WHERE confidence_lower <= actual AND actual <= confidence_upper) AS inside
  FROM r GROUP BY model_version, request_id
)
SELECT model_version, count(*) AS requests, sum(n) AS rows, avg(ndcg) AS ndcg, sum(w) / sum(n) AS avg_confidence_interval,
       sum(inside) / sum(n)::DOUBLE AS coverage
FROM per GROUP BY model_version
