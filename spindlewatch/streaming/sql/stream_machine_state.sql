SELECT record_id, machine_id, predicted_failure, failure_probability, risk_level, is_anomaly, anomaly_score,
       diagnostic_interpretation
FROM feed_diagnoses
