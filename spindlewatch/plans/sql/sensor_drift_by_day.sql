SELECT measured_at::DATE AS measured_day, feature, count(*) AS records, avg(x) AS mean_value,
       (avg(x) - mean) / deviation AS mean_shift
FROM (FROM valid_feed UNPIVOT (x FOR feature IN (air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm,
    tool_wear_min, temp_difference_k, temp_ratio, power_w, overstrain_torque_wear)))
LEFT JOIN baseline USING (feature)
WHERE measured_at IS NOT NULL
GROUP BY measured_day, feature, mean, deviation
