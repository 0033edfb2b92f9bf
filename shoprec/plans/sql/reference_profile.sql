-- needs: drift_samples
SELECT feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75
FROM drift_samples WHERE period = 'baseline' GROUP BY feature
