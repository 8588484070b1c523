-- Each machine's last measured valid record.
SELECT machine_id, record_id, measured_at, failure_probability, risk_level, is_anomaly
FROM feed_states
WHERE machine_id IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY measured_at DESC, record_id DESC) = 1
