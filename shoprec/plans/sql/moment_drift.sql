-- needs: drift_samples
WITH m AS (SELECT feature, period, avg(value) AS mean, stddev_samp(value) AS std FROM drift_samples GROUP BY 1, 2)
SELECT b.feature, abs(c.mean - b.mean) AS mean_difference, abs(c.std - b.std) AS std_difference
FROM m b JOIN m c ON b.feature = c.feature AND b.period = 'baseline' AND c.period = 'current'
