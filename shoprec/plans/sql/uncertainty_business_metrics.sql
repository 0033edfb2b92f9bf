-- needs: served_actuals, events_clean, item_props
WITH r AS (
  SELECT a.*, confidence_upper - confidence_lower AS width, confidence_upper - confidence_lower > 0.9 AS uncertain,
         coalesce(p.price, 0.0) AS price0,
         (SELECT count(*) FROM events_clean e WHERE e.visitorid = a.visitorid AND e.event_ts < a.ts) < 5 AS cold
  FROM served_actuals a LEFT JOIN item_props p ON p.itemid = a.itemid
),
cov AS (SELECT model_version, avg(CASE WHEN certain THEN 1.0 ELSE 0.0 END) AS user_coverage FROM (
  SELECT model_version, request_id, bool_or(NOT uncertain) AS certain FROM r GROUP BY 1, 2) GROUP BY 1)
SELECT r.model_version,
       CASE WHEN count(*) FILTER (WHERE actual > 0) > 0 THEN (count(*) FILTER (WHERE actual > 0 AND uncertain)) / (count(*) FILTER (WHERE actual > 0))::DOUBLE END AS uncertain_ctr_ratio,
       any_value(cov.user_coverage) AS user_coverage,
       coalesce(sum(price0) FILTER (WHERE uncertain AND actual = 3), 0.0) AS revenue_at_risk,
       avg(width) FILTER (WHERE cold) AS cold_start_uncertainty
FROM r JOIN cov USING (model_version) GROUP BY r.model_version
