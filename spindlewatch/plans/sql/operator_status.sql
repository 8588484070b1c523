SELECT udi, model_name,
       CASE WHEN predicted = 1 OR shown >= 0.5 THEN 'FAILURE WARNING'
            WHEN shown >= 0.2 THEN 'ELEVATED RISK' ELSE 'NOMINAL HEALTH' END AS machine_status,
       CASE WHEN probability >= 0.6 THEN 'High' WHEN probability >= 0.2 THEN 'Medium' ELSE 'Low' END AS risk_level,
       round_even(100 * shown * 10, 0) / 10 AS risk_pct
FROM (SELECT *, round_even(probability * 1e4, 0) / 1e4 AS shown FROM holdout_scores WHERE isfinite(probability))
