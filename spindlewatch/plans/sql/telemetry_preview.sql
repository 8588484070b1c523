SELECT (row_number() OVER ())::INT AS row_no, *
FROM (SELECT * FROM readings ORDER BY ALL NULLS FIRST LIMIT 5)
