SELECT model_name,
       CASE WHEN probability >= 0.6 THEN 'High' WHEN probability >= 0.2 THEN 'Medium' ELSE 'Low' END AS risk_level,
       count(*) AS total_rows, avg(probability) AS mean_probability,
       count(*) FILTER (actual IN (0, 1)) AS labelled_rows, count(*) FILTER (actual = 1) AS failures,
       avg(actual) FILTER (actual IN (0, 1)) AS failure_rate
FROM holdout_scores
WHERE isfinite(probability)
GROUP BY ALL
