-- Each feed record once, with its sensors as numbers and the names of its bad inputs.
WITH parsed AS (
    SELECT DISTINCT record_id, batch_id, machine_id, measured_at, product_type,
           list_transform([air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min],
               lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                                   AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END) AS n
    FROM scoring_feed)
SELECT * EXCLUDE (n), n[1] AS air_temp_k, n[2] AS process_temp_k, n[3] AS rotational_speed_rpm,
       n[4] AS torque_nm, n[5] AS tool_wear_min,
       list_where(['product_type', 'air_temp_k', 'process_temp_k', 'rotational_speed_rpm', 'torque_nm',
                   'tool_wear_min'],
                  [coalesce(product_type NOT IN ('L', 'M', 'H'), true), coalesce(n[1] = 0, true),
                   n[2] IS NULL, n[3] IS NULL, n[4] IS NULL, n[5] IS NULL]) AS bad
FROM parsed
