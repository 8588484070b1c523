SELECT failure_mode, count(flag) AS known_rows, count(*) FILTER (flag = 1) AS flagged_rows,
       round_even(100 * flagged_rows / nullif(known_rows, 0) * 100, 0) / 100 AS rate_pct,
       count(*) FILTER (flag = 1 AND machine_failure = 1) AS with_failure,
       count(*) FILTER (flag = 1 AND machine_failure = 0) AS without_failure
FROM unnest(['twf', 'hdf', 'pwf', 'osf', 'rnf']) AS modes(failure_mode)
LEFT JOIN (FROM telemetry UNPIVOT (flag FOR failure_mode IN (twf, hdf, pwf, osf, rnf))) USING (failure_mode)
GROUP BY failure_mode
