SELECT model_name, coalesce(variant, 'unknown') AS product_type,
       count(*) FILTER (actual = 0 AND predicted = 0) AS tn, count(*) FILTER (actual < predicted) AS fp,
       count(*) FILTER (actual > predicted) AS fn, count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM judged
LEFT JOIN (SELECT udi, min(product_type) AS variant FROM telemetry
           WHERE product_type IN ('L', 'M', 'H') GROUP BY udi) USING (udi)
GROUP BY model_name, variant
