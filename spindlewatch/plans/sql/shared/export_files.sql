-- Each file's header and where it has the mandatory columns.
SELECT file_id,
       coalesce(any_value(fields) FILTER (line_no = 1), []) AS header_names,
       ['UDI', 'Product ID', 'Type', 'Air temperature [K]', 'Process temperature [K]',
        'Rotational speed [rpm]', 'Torque [Nm]', 'Tool wear [min]', 'Machine failure',
        'TWF', 'HDF', 'PWF', 'OSF', 'RNF'] AS mandatory,
       list_has_all(header_names, mandatory) AS accepted,
       count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
FROM export_fields
GROUP BY file_id
