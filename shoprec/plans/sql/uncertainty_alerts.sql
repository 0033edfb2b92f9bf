-- needs: served_actuals, events_clean, item_props
WITH m AS (
  SELECT r.model_version,
         CASE WHEN count(*) FILTER (WHERE actual > 0) > 0 THEN (count(*) FILTER (WHERE actual > 0 AND uncertain)) / (count(*) FILTER (WHERE actual > 0))::DOUBLE END AS uncertain_ctr_ratio,
         any_value(cov.user_coverage) AS user_coverage,
         coalesce(sum(price0) FILTER (WHERE uncertain AND actual = 3), 0.0) AS revenue_at_risk,
         avg(width) FILTER (WHERE cold) AS cold_start_uncertainty
  FROM (
    SELECT a.*, confidence_upper - confidence_lower AS width, confidence_upper - confidence_lower > 0.9 AS uncertain,
           coalesce(p.price, 0.0) AS price0,
           (SELECT count(*) FROM events_clean e WHERE e.visitorid = a.visitorid AND e.event_ts < a.ts) < 5 AS cold
    FROM served_actuals a LEFT JOIN item_props p ON p.itemid = a.itemid
  ) r
  JOIN (SELECT model_version, avg(CASE WHEN certain THEN 1.0 ELSE 0.0 END) AS user_coverage FROM (
          SELECT model_version, request_id, bool_or(NOT (confidence_upper - confidence_lower > 0.9)) AS certain
          FROM served_actuals GROUP BY 1, 2) GROUP BY 1) cov USING (model_version)
  GROUP BY r.model_version
)
SELECT model_version, 'uncertain_ctr_ratio' AS metric, uncertain_ctr_ratio AS value, 0.3 AS threshold, coalesce(uncertain_ctr_ratio > 0.3, false) AS alert FROM m
UNION ALL SELECT model_version, 'user_coverage', user_coverage, 0.7, coalesce(user_coverage < 0.7, false) FROM m
UNION ALL SELECT model_version, 'revenue_at_risk', revenue_at_risk, 1000.0, coalesce(revenue_at_risk > 1000, false) FROM m
UNION ALL SELECT model_version, 'cold_start_uncertainty', cold_start_uncertainty, 0.5, coalesce(cold_start_uncertainty > 0.5, false) FROM m
