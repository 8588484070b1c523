-- Each reading with the results of the row checks.
SELECT *,
       14 - list_count([udi::TEXT, product_id, product_type, air_temp_k::TEXT, process_temp_k::TEXT,
                        rotational_speed_rpm::TEXT, torque_nm::TEXT, tool_wear_min::TEXT])
          - list_count([machine_failure, twf, hdf, pwf, osf, rnf]) AS gaps,
       list_filter([if(air_temp_k NOT BETWEEN 273.15 AND 373.15, 'air_temp_k', NULL),
                    if(process_temp_k NOT BETWEEN 273.15 AND 373.15, 'process_temp_k', NULL),
                    if(rotational_speed_rpm NOT BETWEEN 100 AND 10000, 'rotational_speed_rpm', NULL),
                    if(torque_nm NOT BETWEEN 0.1 AND 500, 'torque_nm', NULL),
                    if(tool_wear_min NOT BETWEEN 0 AND 1000, 'tool_wear_min', NULL)],
                   lambda sensor: sensor IS NOT NULL) AS violated,
       coalesce(process_temp_k <= air_temp_k, false) AS inverted,
       len(list_filter([twf, hdf, pwf, osf, rnf], lambda flag: flag = 1)) AS modes_set
FROM readings
