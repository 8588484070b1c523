SELECT udi, machine_failure, if(product_type = 'H', 1, 0)::DOUBLE AS type_h,
       if(product_type = 'L', 1, 0)::DOUBLE AS type_l, if(product_type = 'M', 1, 0)::DOUBLE AS type_m,
       air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min,
       temp_difference_k, temp_ratio, power_w, overstrain_torque_wear
FROM reading_features
WHERE complete
