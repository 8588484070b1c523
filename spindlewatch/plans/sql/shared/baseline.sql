-- Mean and population deviation of each numeric feature over the complete readings.
SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
FROM (SELECT * FROM reading_features WHERE complete)
UNPIVOT (x FOR feature IN (air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min,
                           temp_difference_k, temp_ratio, power_w, overstrain_torque_wear))
GROUP BY feature
