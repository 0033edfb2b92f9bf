-- needs: served_actuals, events_clean
WITH per AS (
  SELECT model_version, request_id, any_value(visitorid) AS visitorid, any_value(ts) AS ts,
         min(rank) FILTER (WHERE actual > 0) AS first_rank,
         count(*) FILTER (WHERE actual > 0 AND rank <= 10) AS hits
  FROM served_actuals GROUP BY model_version, request_id
),
rel AS (
  SELECT p.*, (SELECT count(DISTINCT e.itemid) FROM events_clean e
               WHERE e.visitorid = p.visitorid AND e.event_type IN (1, 2, 3)
                 AND epoch_us(e.event_ts) >= epoch_us(p.ts) AND epoch_us(e.event_ts) < epoch_us(p.ts) + 86400000000) AS n_rel
  FROM per p
)
SELECT model_version, count(*) AS requests, avg(coalesce(1.0 / first_rank, 0.0)) AS mrr, avg(hits / 10.0) AS precision_at_k,
       avg(CASE WHEN n_rel > 0 THEN hits / n_rel::DOUBLE END) AS recall_at_k
FROM rel GROUP BY model_version
