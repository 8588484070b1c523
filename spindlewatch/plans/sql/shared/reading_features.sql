-- Each reading with its nine numeric features, null where a sensor is not finite.
SELECT *,
       process_temp_k - air_temp_k AS temp_difference_k,
       process_temp_k / nullif(air_temp_k, 0) AS temp_ratio,
       torque_nm * (rotational_speed_rpm * (2 * pi() / 60)) AS power_w,
       torque_nm * tool_wear_min AS overstrain_torque_wear,
       temp_ratio IS NOT NULL AND power_w IS NOT NULL AND overstrain_torque_wear IS NOT NULL AS complete
FROM (
    SELECT * REPLACE (
        if(isfinite(air_temp_k), air_temp_k, NULL) AS air_temp_k,
        if(isfinite(process_temp_k), process_temp_k, NULL) AS process_temp_k,
        rotational_speed_rpm::DOUBLE AS rotational_speed_rpm,
        if(isfinite(torque_nm), torque_nm, NULL) AS torque_nm,
        tool_wear_min::DOUBLE AS tool_wear_min)
    FROM telemetry)
