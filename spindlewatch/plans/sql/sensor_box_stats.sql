WITH boxes AS (
    SELECT feature, machine_failure, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75,
           p25 - 1.5 * (p75 - p25) - 1e-9 AS low_fence, p75 + 1.5 * (p75 - p25) + 1e-9 AS high_fence
    FROM feature_values
    WHERE feature_no <= 5 AND machine_failure IN (0, 1)
    GROUP BY feature, machine_failure)
SELECT feature AS sensor,
       ['Air temperature', 'Process temperature', 'Rotational speed', 'Torque', 'Tool wear'][feature_no]
           AS sensor_title,
       machine_failure, count(*) AS value_count, p25, p50, p75,
       least(min(x) FILTER (x BETWEEN low_fence AND high_fence), p25) AS whisker_low,
       greatest(max(x) FILTER (x BETWEEN low_fence AND high_fence), p75) AS whisker_high,
       count(*) FILTER (x < low_fence) AS low_outliers, count(*) FILTER (x > high_fence) AS high_outliers
FROM feature_values JOIN boxes USING (feature, machine_failure)
GROUP BY feature, feature_no, machine_failure, p25, p50, p75
