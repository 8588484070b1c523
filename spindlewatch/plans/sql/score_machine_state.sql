SELECT record_id, product_type, air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min,
       predicted_failure, failure_probability, risk_level, is_anomaly,
       if(is_anomaly, 'Anomaly', 'Normal') AS anomaly_label, anomaly_score, diagnostic_interpretation
FROM feed_diagnoses
