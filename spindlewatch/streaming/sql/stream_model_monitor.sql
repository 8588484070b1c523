SELECT model_name, count(*) - count(cell) AS skipped_rows,
       count(*) FILTER (cell = 0) AS tn, count(*) FILTER (cell = 1) AS fp,
       count(*) FILTER (cell = 2) AS fn, count(*) FILTER (cell = 3) AS tp,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate
FROM (SELECT model_name,
             if(actual IN (0, 1) AND predicted IN (0, 1) AND isfinite(probability), 2 * actual + predicted, NULL)
                 AS cell
      FROM holdout_scores)
GROUP BY model_name
