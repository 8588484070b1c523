SELECT model_name, step_no AS point_no, threshold, tp / (tp + fp) AS precision,
       coalesce(tp / nullif(all_failures, 0), 1) AS recall,
       all_failures / (all_failures + all_normals) AS prevalence
FROM score_steps
UNION ALL
SELECT model_name, 0, NULL, 1, 0, avg(actual) FROM judged GROUP BY model_name
