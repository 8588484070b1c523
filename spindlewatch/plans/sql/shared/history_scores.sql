-- Each complete reading's score by each saved model.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS reading, udi, product_type, machine_failure,
           [if(product_type = 'H', 1, 0), if(product_type = 'L', 1, 0), if(product_type = 'M', 1, 0),
            air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min,
            temp_difference_k, temp_ratio, power_w, overstrain_torque_wear] AS x
    FROM reading_features
    WHERE complete),
walk AS (
    SELECT reading, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS node FROM numbered
    UNION ALL
    SELECT reading, tree_id, if(x[feature + 1] <= threshold, left_child, right_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN numbered USING (reading)
    WHERE feature >= 0),
leaves AS (
    SELECT reading, model_name, sum(leaf_value) AS total, avg(leaf_value) AS mean
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE feature < 0
    GROUP BY ALL)
SELECT udi, product_type, machine_failure, model_name, cutoff, score_min, score_max,
       CASE model_name WHEN 'failure_forest' THEN mean
                       WHEN 'failure_booster' THEN 1 / (1 + exp(-(intercept + total)))
                       ELSE pow(2, -mean / path_norm) END AS score
FROM leaves JOIN numbered USING (reading) JOIN saved_models USING (model_name)
