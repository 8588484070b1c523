WITH steps AS (
    SELECT model_name, score > cutoff AS alert, sum(1 - machine_failure) AS normals,
           sum(machine_failure) AS failures,
           sum(count(*)) OVER from_top AS alerts, sum(sum(machine_failure)) OVER from_top AS hits
    FROM history_scores
    WHERE machine_failure IN (0, 1)
    GROUP BY model_name, score, cutoff
    WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC))
SELECT model_name,
       coalesce(sum(normals) FILTER (NOT alert), 0)::BIGINT AS tn,
       coalesce(sum(normals) FILTER (alert), 0)::BIGINT AS fp,
       coalesce(sum(failures) FILTER (NOT alert), 0)::BIGINT AS fn,
       coalesce(sum(failures) FILTER (alert), 0)::BIGINT AS tp,
       coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       coalesce(sum(normals * (hits - failures / 2)) / nullif(sum(normals) * sum(failures), 0), 0.5) AS roc_auc,
       coalesce(sum(failures * hits / alerts) / nullif(sum(failures), 0), 0) AS pr_auc
FROM unnest(['failure_forest', 'failure_booster']) AS classifiers(model_name) LEFT JOIN steps USING (model_name)
GROUP BY model_name
