SELECT udi, (score > cutoff)::INT AS predicted_failure, round_even(score * 1e4, 0) / 1e4 AS failure_probability,
       CASE WHEN score >= 0.6 THEN 'High' WHEN score >= 0.2 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM history_scores
WHERE model_name = 'failure_forest' AND product_type IN ('L', 'M', 'H')
