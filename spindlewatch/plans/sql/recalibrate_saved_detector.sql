WITH scores AS (
    SELECT score, cutoff, quantile_cont(score, 0.96::DOUBLE) OVER () AS percentile
    FROM history_scores WHERE model_name = 'outlier_forest')
SELECT count(*) AS scored_rows,
       (SELECT cutoff FROM saved_models WHERE model_name = 'outlier_forest') AS old_cutoff,
       max(percentile) AS new_cutoff, min(score) AS new_score_min, max(score) AS new_score_max,
       count(*) FILTER (score > cutoff) AS old_anomalies, count(*) FILTER (score > percentile) AS new_anomalies
FROM scores
