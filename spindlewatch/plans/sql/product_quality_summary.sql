SELECT product_id, count(*) AS total_rows, count(DISTINCT udi) AS distinct_udis,
       count(*) FILTER (NOT complete) AS incomplete_rows, count(*) FILTER (machine_failure = 1) AS failures,
       avg(machine_failure) FILTER (machine_failure IN (0, 1)) AS failure_rate,
       median(torque_nm) AS median_torque_nm, max(overstrain_torque_wear) AS max_overstrain
FROM reading_features
WHERE product_id IS NOT NULL
GROUP BY product_id
