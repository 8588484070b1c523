WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT row_no, doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
), spread AS (
    SELECT content, count(DISTINCT source) AS n_sites, min(doc_id) AS first_doc_id FROM lines GROUP BY content
), judged AS (
    SELECT *, content != '' AND n_sites >= 3 AND doc_id IS DISTINCT FROM first_doc_id AS is_boilerplate
    FROM lines JOIN spread USING (content)
), cleaned AS (
    SELECT row_no,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS text,
        count(*) FILTER (is_boilerplate) AS removed
    FROM judged
    GROUP BY row_no
)
SELECT doc_id, text, coalesce(removed, 0) AS n_removed_lines
FROM texts LEFT JOIN cleaned USING (row_no)
