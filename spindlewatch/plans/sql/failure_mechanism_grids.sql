SELECT view_name, floor(x)::BIGINT AS x_cell, floor(y)::BIGINT AS y_cell,
       count(*) FILTER (machine_failure = 0) AS normals, count(*) FILTER (machine_failure = 1) AS failures
FROM (SELECT machine_failure, unnest(['speed_torque', 'air_difference', 'wear_torque']) AS view_name,
             unnest([rotational_speed_rpm / 50, air_temp_k / 0.5, tool_wear_min / 10]) AS x,
             unnest([torque_nm / 2, temp_difference_k / 0.25, torque_nm / 2]) AS y
      FROM reading_features WHERE machine_failure IN (0, 1))
WHERE isfinite(x) AND isfinite(y)
GROUP BY ALL
