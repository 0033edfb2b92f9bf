-- needs: recent
SELECT log, record_ts, model_version, ndcg, avg_confidence_interval, coverage, drift_detected, drift_features FROM recent
