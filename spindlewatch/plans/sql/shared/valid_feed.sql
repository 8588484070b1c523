-- The valid feed records with their features.
SELECT * EXCLUDE (bad),
       (product_type = 'H')::DOUBLE AS type_h,
       (product_type = 'L')::DOUBLE AS type_l,
       (product_type = 'M')::DOUBLE AS type_m,
       process_temp_k - air_temp_k AS temp_difference_k,
       process_temp_k / air_temp_k AS temp_ratio,
       torque_nm * (rotational_speed_rpm * (2 * pi() / 60)) AS power_w,
       torque_nm * tool_wear_min AS overstrain_torque_wear
FROM feed_records
WHERE len(bad) = 0
