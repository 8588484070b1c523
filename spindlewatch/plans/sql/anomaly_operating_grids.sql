SELECT detector, view_name, floor(x)::BIGINT AS x_cell, floor(y)::BIGINT AS y_cell,
       count(*) FILTER (NOT is_anomaly) AS inliers, count(*) FILTER (is_anomaly) AS anomalies
FROM (SELECT detector, is_anomaly, unnest(['speed_torque', 'difference_power']) AS view_name,
             unnest([rotational_speed_rpm / 50, temp_difference_k / 0.25]) AS x,
             unnest([torque_nm / 2, power_w / 250]) AS y
      FROM flagged_scores JOIN reading_features USING (udi)
      WHERE complete)
GROUP BY ALL
