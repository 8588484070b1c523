WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (machine_failure = 1) AS f, (n + 4) // 5 AS test_n,
           coalesce((2 * test_n * f + n) // nullif(2 * n, 0), 0) AS test_f
    FROM reading_features
    WHERE complete AND machine_failure IN (0, 1))
SELECT split_name, total_rows, total_rows - failures AS normals, failures,
       round_even(100 * failures / nullif(total_rows, 0) * 100, 0) / 100 AS failure_pct,
       round_even(normals / nullif(failures, 0) * 100, 0) / 100 AS imbalance_ratio,
       imbalance_ratio::TEXT || ':1' AS ratio_text
FROM (SELECT unnest(['train', 'test']) AS split_name, unnest([n - test_n, test_n]) AS total_rows,
             unnest([f - test_f, test_f]) AS failures
      FROM sizes)
