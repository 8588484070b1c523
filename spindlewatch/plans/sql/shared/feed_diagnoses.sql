-- The scored feed records with their findings.
WITH found AS (
    SELECT *,
           CASE WHEN failure_probability >= 0.5 THEN 1 WHEN failure_probability >= 0.2 THEN 2 ELSE 3 END AS band,
           list_where(['overstrain', 'power', 'heat', 'wear', 'torque'], [
               band = 1 AND (overstrain_torque_wear > 9000 OR tool_wear_min > 180 AND torque_nm > 50),
               band = 1 AND (power_w < 2200 OR power_w > 8500),
               band = 1 AND temp_difference_k < 8.8 AND air_temp_k > 300,
               band = 2 AND tool_wear_min > 150,
               band = 2 AND torque_nm > 55]) AS causes,
           if(len(causes) > 0, causes, [['multivariate', 'marginal', 'nominal'][band]])
               || if(is_anomaly, ['outlier'], []) AS codes
    FROM feed_states)
SELECT *,
       ['HIGH FAILURE RISK', 'ELEVATED RISK', 'NORMAL'][band] AS severity,
       array_to_string(codes, ',') AS findings,
       severity || ': ' || array_to_string(list_transform(codes, lambda code: CASE code
           WHEN 'overstrain' THEN 'A worn tool is cutting under heavy torque and may be overstrained.'
           WHEN 'power' THEN printf('The spindle runs at %.0f W, out of its safe range.', power_w + 0.0)
           WHEN 'heat' THEN printf('Heat is not getting away: the process is only %.1f K above warm air.',
                                   temp_difference_k)
           WHEN 'multivariate' THEN 'No single limit is broken, but the readings together resemble past failures.'
           WHEN 'wear' THEN 'The tool is nearly due for a change.'
           WHEN 'torque' THEN 'Torque is close to the top of its working range.'
           WHEN 'marginal' THEN 'The readings are borderline and should be watched.'
           WHEN 'nominal' THEN 'Load and temperatures look healthy.'
           WHEN 'outlier' THEN 'This operating state is an outlier for the fleet.'
       END), ' ') AS diagnostic_interpretation
FROM found
