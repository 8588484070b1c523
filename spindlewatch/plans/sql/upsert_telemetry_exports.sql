WITH changes AS (
    SELECT * EXCLUDE (file_id, line_no), file_id AS source_file_id
    FROM typed_exports
    WHERE udi IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY udi ORDER BY file_id DESC, line_no DESC) = 1)
SELECT * FROM changes
UNION ALL
SELECT *, NULL FROM readings ANTI JOIN changes USING (udi)
