-- The lines of accepted files as telemetry rows.
WITH texts AS (
    SELECT file_id, line_no,
           list_transform(mandatory, lambda name: fields[list_position(header_names, name)]) AS raw,
           list_transform(raw, lambda x: if(x IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, x)) AS t,
           list_transform(t, lambda x: CASE
               WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END) AS n,
           list_transform(n, lambda x: if(x = floor(x), try_cast(x AS BIGINT), NULL)) AS i
    FROM export_fields JOIN export_files USING (file_id)
    WHERE accepted AND line_no > 1 AND line_text <> '' AND len(fields) <= len(header_names))
SELECT file_id, line_no, i[1] AS udi, t[2] AS product_id, t[3] AS product_type, n[4] AS air_temp_k,
       n[5] AS process_temp_k, i[6] AS rotational_speed_rpm, n[7] AS torque_nm, i[8] AS tool_wear_min,
       try_cast(i[9] AS INT) AS machine_failure, try_cast(i[10] AS INT) AS twf, try_cast(i[11] AS INT) AS hdf,
       try_cast(i[12] AS INT) AS pwf, try_cast(i[13] AS INT) AS osf, try_cast(i[14] AS INT) AS rnf
FROM texts
