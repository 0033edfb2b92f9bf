-- needs: served_actuals
WITH per AS (SELECT model_version, request_id, bool_or(clicked) AS engaged FROM served_actuals GROUP BY 1, 2)
SELECT a.model_version, a.served_rows, a.ctr, a.conversion_rate, p.engaged_request_share FROM (
  SELECT model_version, count(*) AS served_rows, avg(CAST(clicked AS DOUBLE)) AS ctr, avg(CAST(converted AS DOUBLE)) AS conversion_rate
  FROM served_actuals GROUP BY model_version
) a JOIN (SELECT model_version, avg(CAST(engaged AS DOUBLE)) AS engaged_request_share FROM per GROUP BY model_version) p USING (model_version)
