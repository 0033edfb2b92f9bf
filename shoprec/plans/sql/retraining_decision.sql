-- needs: decision
SELECT as_of, n_performance, n_drift, first_ndcg, last_ndcg, degradation, latest_drift_detected,
       n_performance > 0 AND n_drift > 0 AND (coalesce(degradation > 0.1, false) OR coalesce(latest_drift_detected, false)) AS retrain
FROM decision
