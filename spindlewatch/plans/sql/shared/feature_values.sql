-- One row per non-null numeric feature of a reading, and one for its label.
SELECT * FROM (
    SELECT machine_failure,
           unnest(['air_temp_k', 'process_temp_k', 'rotational_speed_rpm', 'torque_nm', 'tool_wear_min',
                   'temp_difference_k', 'temp_ratio', 'power_w', 'overstrain_torque_wear',
                   'machine_failure']) AS feature,
           unnest([air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min,
                   temp_difference_k, temp_ratio, power_w, overstrain_torque_wear, machine_failure]) AS x,
           unnest(range(1, 11)) AS feature_no
    FROM reading_features)
WHERE x IS NOT NULL
