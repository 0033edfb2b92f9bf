-- needs: recent, decision
WITH s AS (SELECT ndcg, row_number() OVER (ORDER BY record_ts) - 1 AS run FROM recent WHERE log = 'performance' AND ndcg IS NOT NULL),
p AS (SELECT count(*) AS np, avg(ndcg) AS ndcg_mean, stddev_pop(ndcg) AS ndcg_std, regr_slope(ndcg, run) AS ndcg_trend FROM s),
d AS (SELECT count(*) AS nd, avg(CAST(drift_detected AS DOUBLE)) AS drift_frequency, arg_max(drift_detected, record_ts) AS last_drift_detected FROM recent WHERE log = 'drift')
SELECT ndcg_mean, ndcg_std, ndcg_trend, drift_frequency, last_drift_detected,
       (SELECT n_performance > 0 AND n_drift > 0 AND (coalesce(degradation > 0.1, false) OR coalesce(latest_drift_detected, false)) FROM decision) AS needs_retraining
FROM p, d WHERE np > 0 AND nd > 0
