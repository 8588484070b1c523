WITH captures AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        row_number() OVER copies = 1 AS is_first, first_value(page_id) OVER copies AS first_page_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes,
    array_to_string(
        [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, n, 5))::INT + 1, 1) FOR n IN range(1, 160, 5)],
        ''
    ) AS payload_digest,
    if(is_first, 'response', 'revisit') AS record_type,
    if(is_first, NULL, first_page_id) AS refers_to,
    NULL::VARCHAR AS problem
FROM captures
