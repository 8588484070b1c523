WITH corners AS (
    SELECT * FROM score_steps
    QUALIFY step_no = 1 OR [normals, failures] IS DISTINCT FROM
        lead([normals, failures]) OVER (PARTITION BY model_name ORDER BY step_no)),
points AS (
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY step_no) AS point_no, threshold,
           fp, tp, all_normals, all_failures
    FROM corners
    UNION ALL
    SELECT model_name, 0, NULL, 0, 0, all_normals, all_failures FROM corners WHERE step_no = 1)
SELECT model_name, point_no, threshold, fp, tp,
       fp / nullif(all_normals, 0) AS fpr, tp / nullif(all_failures, 0) AS tpr
FROM points
