SELECT model_name, coalesce(mode_name, 'none') AS failure_mode, count(*) AS failures,
       count(*) FILTER (predicted = 1) AS caught, failures - caught AS missed, caught / failures AS recall
FROM holdout_scores
LEFT JOIN (SELECT DISTINCT udi, mode_name
           FROM telemetry UNPIVOT (flag FOR mode_name IN (twf, hdf, pwf, osf, rnf)) WHERE flag = 1) USING (udi)
WHERE actual = 1 AND predicted IN (0, 1)
GROUP BY model_name, mode_name
