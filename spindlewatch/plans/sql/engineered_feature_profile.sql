SELECT feature, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
       median(x) AS p50, max(x) AS max_value
FROM unnest(['temp_difference_k', 'temp_ratio', 'power_w', 'overstrain_torque_wear']) AS profiled(feature)
LEFT JOIN feature_values USING (feature)
GROUP BY feature
