SELECT sensor, low::DOUBLE AS lower_bound, high::DOUBLE AS upper_bound, count(x) AS checked,
       count(*) FILTER (x < low) AS too_low, count(*) FILTER (x > high) AS too_high,
       too_low + too_high AS violations
FROM (VALUES ('air_temp_k', 273.15, 373.15), ('process_temp_k', 273.15, 373.15),
             ('rotational_speed_rpm', 100, 10000), ('torque_nm', 0.1, 500),
             ('tool_wear_min', 0, 1000)) AS bounds(sensor, low, high)
LEFT JOIN (FROM readings UNPIVOT (x FOR sensor IN (air_temp_k, process_temp_k, rotational_speed_rpm,
                                                   torque_nm, tool_wear_min))) USING (sensor)
GROUP BY sensor, low, high
