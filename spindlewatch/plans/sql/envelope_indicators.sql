SELECT udi, temp_difference_k, (torque_nm * rotational_speed_rpm * 2 * pi() / 60) / 1000 AS power_kw,
       overstrain_torque_wear AS overstrain_index,
       CASE temp_difference_k >= 8.9 WHEN true THEN 'Normal > 8.9 K' WHEN false THEN 'Critical < 8.9 K' END
           AS thermal_status,
       CASE power_kw BETWEEN 2 AND 9 WHEN true THEN 'Safe: 2.0 - 9.0 kW' WHEN false THEN 'Envelope Breach' END
           AS power_status,
       CASE overstrain_index > 9000 WHEN true THEN 'Critical > 9000' WHEN false THEN 'Nominal' END
           AS overstrain_status
FROM reading_features
