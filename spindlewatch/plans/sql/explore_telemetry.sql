WITH sensors AS (
    SELECT feature AS subject, machine_failure, x
    FROM unnest(['air_temp_k', 'process_temp_k', 'rotational_speed_rpm', 'torque_nm', 'tool_wear_min',
                 'machine_failure']) AS subjects(feature)
    LEFT JOIN feature_values USING (feature))
SELECT 'class_count' AS metric, machine_failure::TEXT AS subject, count(udi)::DOUBLE AS metric_value
FROM range(2) AS classes(machine_failure) LEFT JOIN telemetry USING (machine_failure)
GROUP BY machine_failure
UNION ALL
SELECT 'type_failure_pct', product_type,
       round_even(100 * count(*) FILTER (machine_failure = 1)
                  / nullif(count(*) FILTER (machine_failure IN (0, 1)), 0) * 100, 0) / 100
FROM unnest(['L', 'M', 'H']) AS variants(product_type) LEFT JOIN telemetry USING (product_type)
GROUP BY product_type
UNION ALL
SELECT unnest(['normal_median', 'failure_median']), subject,
       round_even(unnest([median(x) FILTER (machine_failure = 0),
                          median(x) FILTER (machine_failure = 1)]) * 100, 0) / 100
FROM sensors WHERE subject <> 'machine_failure'
GROUP BY subject
UNION ALL
SELECT 'failure_correlation', subject, round_even(nullif(corr(x, machine_failure), 'NaN'::DOUBLE) * 1e4, 0) / 1e4
FROM sensors
GROUP BY subject
