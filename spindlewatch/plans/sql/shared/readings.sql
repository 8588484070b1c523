-- The telemetry with null in place of NaN.
SELECT udi, product_id, product_type,
       if(isnan(air_temp_k), NULL, air_temp_k) AS air_temp_k,
       if(isnan(process_temp_k), NULL, process_temp_k) AS process_temp_k,
       rotational_speed_rpm,
       if(isnan(torque_nm), NULL, torque_nm) AS torque_nm,
       tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf
FROM telemetry
