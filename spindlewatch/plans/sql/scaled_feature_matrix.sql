PIVOT (
    SELECT record_id, type_h, type_l, type_m, feature, (x - mean) / deviation AS scaled
    FROM (FROM valid_feed UNPIVOT (x FOR feature IN (air_temp_k, process_temp_k, rotational_speed_rpm,
        torque_nm, tool_wear_min, temp_difference_k, temp_ratio, power_w, overstrain_torque_wear)))
    LEFT JOIN baseline USING (feature))
ON feature IN (air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min,
               temp_difference_k, temp_ratio, power_w, overstrain_torque_wear)
USING first(scaled)
