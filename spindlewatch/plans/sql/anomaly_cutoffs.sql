SELECT detector, count(*) AS scored_rows, cutoff, score_min, score_max, count(*) FILTER (is_anomaly) AS anomalies,
       round_even(100 * anomalies / scored_rows * 100, 0) / 100 AS anomaly_pct,
       min(raw_score) FILTER (is_anomaly) AS lowest_anomaly
FROM flagged_scores
GROUP BY detector, cutoff, score_min, score_max
