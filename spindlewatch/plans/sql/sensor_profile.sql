SELECT column_name, value_count, round_even(COLUMNS(* EXCLUDE (column_name, value_count)) * 1e4, 0) / 1e4
FROM (
    SELECT feature AS column_name, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev,
           min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM unnest(['air_temp_k', 'process_temp_k', 'rotational_speed_rpm', 'torque_nm', 'tool_wear_min',
                 'machine_failure']) AS profiled(feature)
    LEFT JOIN feature_values USING (feature)
    GROUP BY feature)
