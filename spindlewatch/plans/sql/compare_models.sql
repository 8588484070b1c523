WITH counts AS (
    SELECT model_name,
           count(*) FILTER (actual = 0 AND predicted = 0) AS tn, count(*) FILTER (actual < predicted) AS fp,
           count(*) FILTER (actual > predicted) AS fn, count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
           (tn + tp) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
    FROM judged
    GROUP BY model_name),
areas AS (
    SELECT model_name,
           coalesce(sum(failures * (all_normals - fp + normals / 2) / nullif(all_normals * all_failures, 0)), 0.5)
               AS roc_auc,
           coalesce(sum(failures / nullif(all_failures, 0) * tp / (tp + fp)), 0) AS pr_auc
    FROM score_steps
    GROUP BY model_name),
rounded AS (
    SELECT model_name, tn, fp, fn, tp, round_even(COLUMNS('accuracy|precision|recall|_score|_auc') * 1e4, 0) / 1e4,
           list_position(['logistic_balanced', 'random_forest', 'boosted_trees'], model_name) AS preference
    FROM counts JOIN areas USING (model_name))
SELECT * EXCLUDE (preference), (row_number() OVER (ORDER BY f1_score DESC, model_name))::INT AS f1_rank,
       preference IS NOT NULL
           AND row_number() OVER (PARTITION BY preference IS NULL ORDER BY f1_score DESC, preference) = 1
           AS selected
FROM rounded
