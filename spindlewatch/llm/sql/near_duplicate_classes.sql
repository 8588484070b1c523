WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_no, place, n_words,
        string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS shingle
    FROM (
        SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    )
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, shingle FROM windows WHERE place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), intersections AS (
    SELECT one.row_no, other.row_no AS partner, count(*) AS shared
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.row_no != other.row_no
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT intersections.row_no, partner
    FROM intersections JOIN sizes one USING (row_no) JOIN sizes other ON other.row_no = partner
    WHERE 100 * shared >= 80 * (one.size + other.size - shared)
), reached AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_no = texts.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE links.row_no = texts.row_no) AS n_links
FROM texts LEFT JOIN sizes USING (row_no)
