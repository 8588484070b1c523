SELECT batch_id, records, invalid_records, invalid_records = 0 AS accepted,
       list_filter(['product_type', 'air_temp_k', 'process_temp_k', 'rotational_speed_rpm', 'torque_nm',
                    'tool_wear_min'], lambda name: list_contains(all_bad, name))[1] AS first_error,
       bad_types
FROM (
    SELECT batch_id, count(*) AS records, count(*) FILTER (len(bad) > 0) AS invalid_records,
           flatten(list(bad)) AS all_bad,
           count(DISTINCT [product_type]) FILTER (list_contains(bad, 'product_type')) AS bad_types
    FROM feed_records
    GROUP BY batch_id)
