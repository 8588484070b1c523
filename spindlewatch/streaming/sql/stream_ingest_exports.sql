SELECT file_id, accepted,
       count(*) FILTER (accepted AND line_no > 1 AND len(fields) BETWEEN 1 AND len(header_names)) AS loaded_lines,
       data_lines - loaded_lines AS quarantined_lines,
       count(*) FILTER (line_no > 1 AND line_text = '') AS empty_lines
FROM export_fields JOIN export_files USING (file_id)
GROUP BY file_id, accepted, data_lines
