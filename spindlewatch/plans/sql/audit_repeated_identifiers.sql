SELECT id_column, id_value, count(*) AS occurrences, count(DISTINCT reading) AS distinct_rows,
       occurrences - distinct_rows AS exact_copies
FROM (SELECT reading, unnest(['udi', 'product_id']) AS id_column, unnest([udi::TEXT, product_id]) AS id_value
      FROM readings reading)
WHERE id_value IS NOT NULL
GROUP BY id_column, id_value
HAVING count(*) > 1
