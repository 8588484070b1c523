SELECT measured_at::DATE AS measured_day, count(*) AS records, count(*) FILTER (is_anomaly) AS anomalies,
       count(*) FILTER (risk_level = 'High') AS high_risk,
       anomalies / records AS anomaly_rate, high_risk / records AS high_risk_rate
FROM feed_states
WHERE measured_at IS NOT NULL
GROUP BY measured_day
