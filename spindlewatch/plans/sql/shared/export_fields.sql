-- Each export line as a list of unquoted fields.
SELECT file_id, line_no, line_text,
       list_transform(
           regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)[1:if(content = '', 0, -1)],
           lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
FROM (SELECT *, if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text) AS content
      FROM export_lines)
