SELECT udi, air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min,
       array_to_string(violated || if(inverted, ['inversion'], []), ',') AS reasons
FROM checked_readings
WHERE len(violated) > 0 OR inverted
