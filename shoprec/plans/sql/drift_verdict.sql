-- needs: ks
SELECT count(*) AS n_tested, min(p_value) AS min_p_value, coalesce(bool_or(p_value < 0.05), false) AS drift_detected FROM ks
