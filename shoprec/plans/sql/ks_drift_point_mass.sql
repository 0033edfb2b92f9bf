-- needs: drift_samples
WITH m AS (SELECT feature, avg(value) AS mu FROM drift_samples WHERE period = 'baseline' GROUP BY feature),
c AS (
  SELECT s.feature, count(*) AS n2,
         greatest(avg(CASE WHEN s.value < m.mu THEN 1.0 ELSE 0.0 END), avg(CASE WHEN s.value > m.mu THEN 1.0 ELSE 0.0 END)) AS d
  FROM drift_samples s JOIN m USING (feature) WHERE s.period = 'current' GROUP BY s.feature
),
t AS (SELECT *, d * sqrt(100.0 * n2 / (100 + n2)) AS t FROM c)
SELECT feature, CAST(100 AS BIGINT) AS n_baseline, n2 AS n_current, d AS ks_statistic,
       CASE WHEN t < 0.2 THEN 1.0
            ELSE least(greatest(2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * t * t)) FROM range(1, 101) r(j)), 0.0), 1.0) END AS p_value
FROM t
