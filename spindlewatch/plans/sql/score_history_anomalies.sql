SELECT udi, score > cutoff AS is_anomaly, if(is_anomaly, 'Anomaly', 'Normal') AS anomaly_label,
       if(is_anomaly, 'ANOMALOUS OPERATING STATE', 'NOMINAL INLIER') AS anomaly_status,
       round_even(1e4 * least(1, greatest(0, (score - score_min) / greatest(score_max - score_min, 1e-6))), 0)
           / 1e4 AS anomaly_score
FROM history_scores
WHERE model_name = 'outlier_forest' AND product_type IN ('L', 'M', 'H')
