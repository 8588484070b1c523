WITH addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), listed AS (
    SELECT *,
        CASE
            WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/'
        END AS rule,
        nullif(regexp_extract('.' || host, '\.((ads-track|casino-win|cheap-pills|free-bets)\.example\.com)$', 1), '')
            AS blocked_site
    FROM addresses
)
SELECT page_id, host, path, rule,
    if(coalesce(rule IN ('net/', 'example.com/de/'), blocked_site IS NOT NULL), 'block', 'allow') AS verdict,
    blocked_site
FROM listed
