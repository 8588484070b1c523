-- The valid feed records after walking them down every tree of the two deployed forests.
WITH RECURSIVE walk AS (
    SELECT record_id, tree_id, 0 AS node,
           [type_h, type_l, type_m, air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm,
            tool_wear_min, temp_difference_k, temp_ratio, power_w, overstrain_torque_wear] AS x
    FROM (SELECT *, unnest((SELECT list(tree_id) FROM model_trees WHERE model_name LIKE '%forest')) AS tree_id
          FROM valid_feed)
    UNION ALL
    SELECT record_id, tree_id, if(x[feature + 1] <= threshold, left_child, right_child), x
    FROM walk JOIN tree_nodes USING (tree_id, node)
    WHERE feature >= 0),
scores AS (
    SELECT record_id, model_name, cutoff, score_min, score_max,
           if(model_name = 'outlier_forest', pow(2, -avg(leaf_value) / path_norm), avg(leaf_value)) AS score
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN saved_models USING (model_name)
    WHERE feature < 0
    GROUP BY record_id, model_name, path_norm, cutoff, score_min, score_max)
SELECT v.*,
       (f.score > f.cutoff)::INT AS predicted_failure,
       round_even(f.score * 1e4, 0) / 1e4 AS failure_probability,
       CASE WHEN f.score >= 0.6 THEN 'High' WHEN f.score >= 0.2 THEN 'Medium' ELSE 'Low' END AS risk_level,
       o.score > o.cutoff AS is_anomaly,
       round_even(1e4 * least(1, greatest(0,
           (o.score - o.score_min) / greatest(o.score_max - o.score_min, 1e-6))), 0) / 1e4 AS anomaly_score
FROM valid_feed v
JOIN scores f ON f.record_id = v.record_id AND f.model_name = 'failure_forest'
JOIN scores o ON o.record_id = v.record_id AND o.model_name = 'outlier_forest'
