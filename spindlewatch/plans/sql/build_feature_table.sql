SELECT product_type, air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min,
       if(isfinite(air_temp_k) AND isfinite(process_temp_k), process_temp_k - air_temp_k, NULL)
           AS temp_difference_k,
       if(temp_difference_k IS NOT NULL, process_temp_k / nullif(air_temp_k, 0), NULL) AS temp_ratio,
       if(isfinite(torque_nm), torque_nm * (rotational_speed_rpm * (2 * pi() / 60)), NULL) AS power_w,
       if(isfinite(torque_nm), torque_nm * tool_wear_min, NULL) AS overstrain_torque_wear
FROM readings
