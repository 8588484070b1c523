SELECT detector, line AS anomaly_label, count(*) FILTER (counted AND machine_failure = 0) AS normal_machines,
       count(*) FILTER (counted AND machine_failure = 1) AS failure_events,
       normal_machines + failure_events AS total_rows
FROM (SELECT udi, detector, unnest(['Anomaly', 'Normal', 'All']) AS line,
             unnest([is_anomaly, NOT is_anomaly, true]) AS counted
      FROM flagged_scores)
LEFT JOIN outcomes USING (udi)
GROUP BY detector, line
