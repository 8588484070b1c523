SELECT product_type, list_position(['L', 'M', 'H'], product_type) AS display_order, count(*) AS total_rows,
       count(*) FILTER (machine_failure = 1) AS failures,
       round_even(100 * failures / total_rows * 100, 0) / 100 AS failure_pct,
       avg(power_w) AS mean_power_w, avg(overstrain_torque_wear) AS mean_overstrain
FROM reading_features
WHERE machine_failure IN (0, 1) AND product_type IN ('L', 'M', 'H')
GROUP BY product_type
