-- The finite gateway scores, judged against their detector's 96th percentile.
SELECT *, raw_score > cutoff AS is_anomaly, if(is_anomaly, 'Anomaly', 'Normal') AS anomaly_label,
       greatest(score_max - score_min, 1e-6) AS score_range
FROM detector_scores
JOIN (SELECT detector, quantile_cont(raw_score, 0.96::DOUBLE) AS cutoff,
             min(raw_score) AS score_min, max(raw_score) AS score_max
      FROM detector_scores WHERE isfinite(raw_score) GROUP BY detector) USING (detector)
WHERE isfinite(raw_score)
