SELECT file_id, count(line_no) AS total_rows,
       14 * total_rows - list_sum([count(udi), count(product_id), count(product_type), count(air_temp_k),
           count(process_temp_k), count(rotational_speed_rpm), count(torque_nm), count(tool_wear_min),
           count(machine_failure), count(twf), count(hdf), count(pwf), count(osf), count(rnf)])::BIGINT
           AS missing_cells,
       total_rows - count(DISTINCT (udi, product_id, product_type, air_temp_k, process_temp_k,
           rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure, twf, hdf, pwf, osf, rnf))
           FILTER (line_no IS NOT NULL) AS duplicate_rows,
       total_rows - count(DISTINCT [udi]) FILTER (line_no IS NOT NULL) AS duplicate_udi,
       count(*) FILTER (machine_failure = 1) AS failures,
       count(*) FILTER (air_temp_k NOT BETWEEN 273.15 AND 373.15)
           + count(*) FILTER (process_temp_k NOT BETWEEN 273.15 AND 373.15)
           + count(*) FILTER (rotational_speed_rpm NOT BETWEEN 100 AND 10000)
           + count(*) FILTER (torque_nm NOT BETWEEN 0.1 AND 500)
           + count(*) FILTER (tool_wear_min NOT BETWEEN 0 AND 1000) AS bound_violations,
       count(*) FILTER (process_temp_k <= air_temp_k) AS inversions,
       bound_violations = 0 AND inversions = 0 AS physics_passed
FROM export_files LEFT JOIN typed_exports USING (file_id)
WHERE accepted
GROUP BY file_id
