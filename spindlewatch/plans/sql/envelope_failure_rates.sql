SELECT temp_difference_k < 8.9 AS thermal_breach, power_w NOT BETWEEN 2000 AND 9000 AS power_breach,
       overstrain_torque_wear > 9000 AS overstrain_breach, count(*) AS total_rows,
       count(*) FILTER (machine_failure = 1) AS failures, avg(machine_failure) AS failure_rate,
       count(*) FILTER (hdf = 1) AS hdf_rows, count(*) FILTER (pwf = 1) AS pwf_rows,
       count(*) FILTER (osf = 1) AS osf_rows
FROM reading_features
WHERE complete AND machine_failure IN (0, 1)
GROUP BY ALL
