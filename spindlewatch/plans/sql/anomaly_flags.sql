SELECT udi, detector, is_anomaly, anomaly_label, (raw_score - score_min) / score_range AS anomaly_score
FROM flagged_scores
