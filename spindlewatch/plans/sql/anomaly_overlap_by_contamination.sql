WITH cutoffs AS (
    SELECT detector, unnest([1, 2, 4, 8]) AS contamination_pct,
           unnest(quantile_cont(raw_score, [0.99, 0.98, 0.96, 0.92]::DOUBLE[])) AS cutoff
    FROM detector_scores WHERE isfinite(raw_score) GROUP BY detector)
SELECT detector, contamination_pct, cutoff, count(*) FILTER (raw_score > cutoff) AS anomalies,
       count(*) FILTER (raw_score > cutoff AND machine_failure = 1) AS caught,
       count(*) FILTER (raw_score <= cutoff AND machine_failure = 1) AS missed,
       anomalies - caught AS anomalies_without_failure,
       round_even(100 * caught / nullif(caught + missed, 0) * 100, 0) / 100 AS capture_pct,
       round_even(100 * caught / nullif(anomalies, 0) * 100, 0) / 100 AS precision_pct
FROM detector_scores JOIN cutoffs USING (detector) LEFT JOIN outcomes USING (udi)
WHERE isfinite(raw_score)
GROUP BY detector, contamination_pct, cutoff
