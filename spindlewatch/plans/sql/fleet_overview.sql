WITH outliers AS (
    SELECT count(*) AS scored, count(*) FILTER (score > cutoff) AS flagged
    FROM history_scores WHERE model_name = 'outlier_forest'),
fleet AS (
    SELECT count(*) AS units, count(*) FILTER (machine_failure = 1) AS failures,
           nullif(count(product_type), 0) AS typed, count(*) FILTER (product_type = 'L') AS low,
           count(*) FILTER (product_type = 'M') AS medium, count(*) FILTER (product_type = 'H') AS high
    FROM telemetry)
SELECT units AS monitored_units, failures,
       round_even(100 * failures / nullif(units, 0) * 100, 0) / 100 AS failure_pct,
       scored AS scored_units, flagged AS anomalies,
       round_even(100 * flagged / nullif(scored, 0) * 100, 0) / 100 AS anomaly_pct,
       round_even(100 * low / typed * 100, 0) / 100 AS type_l_pct,
       round_even(100 * medium / typed * 100, 0) / 100 AS type_m_pct,
       round_even(100 * high / typed * 100, 0) / 100 AS type_h_pct
FROM fleet POSITIONAL JOIN outliers
