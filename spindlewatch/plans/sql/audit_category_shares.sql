SELECT column_name, category, count(*) AS row_count,
       round_even(100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) * 100, 0) / 100 AS share_pct,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT AS size_rank
FROM (SELECT unnest(['product_type', 'machine_failure']) AS column_name,
             unnest([product_type, machine_failure::TEXT]) AS category
      FROM telemetry)
WHERE category IS NOT NULL
GROUP BY column_name, category
