SELECT model_name, count(*) AS total_rows,
       count(*) FILTER (actual = 1 AND predicted = 1 AND flagged) AS caught_by_both,
       count(*) FILTER (actual = 1 AND predicted = 1 AND NOT flagged) AS classifier_only,
       count(*) FILTER (actual = 1 AND predicted = 0 AND flagged) AS detector_only,
       count(*) FILTER (actual = 1 AND predicted = 0 AND NOT flagged) AS missed_by_both,
       count(*) FILTER (actual = 0 AND predicted = 1) AS classifier_false_alarms,
       count(*) FILTER (actual = 0 AND predicted = 0 AND flagged) AS added_false_alarms
FROM holdout_scores
JOIN (SELECT udi, bool_or(is_anomaly) AS flagged FROM flagged_scores GROUP BY udi) USING (udi)
WHERE actual IN (0, 1) AND predicted IN (0, 1)
GROUP BY model_name
