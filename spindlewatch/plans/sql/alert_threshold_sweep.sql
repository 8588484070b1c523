WITH alerts AS (
    SELECT *, (probability >= threshold_pct / 100)::INT AS alert
    FROM (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM judged)),
measured AS (
    SELECT model_name, threshold_pct,
           count(*) FILTER (actual = 0 AND alert = 0) AS tn, count(*) FILTER (actual < alert) AS fp,
           count(*) FILTER (actual > alert) AS fn, count(*) FILTER (actual = 1 AND alert = 1) AS tp,
           coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
           coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate
    FROM alerts
    GROUP BY model_name, threshold_pct)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best
FROM measured
