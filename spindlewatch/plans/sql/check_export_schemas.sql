SELECT file_id, len(header_names)::INT AS header_columns,
       array_to_string(list_filter(mandatory, lambda x: NOT list_contains(header_names, x)), '|') AS missing_names,
       array_to_string(list_filter(header_names, lambda x: NOT list_contains(mandatory, x)), '|') AS extra_names,
       accepted, data_lines
FROM export_files
