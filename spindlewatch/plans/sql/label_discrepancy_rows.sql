SELECT udi, product_id, if(machine_failure = 0, 'rnf_only', 'failure_without_mode') AS discrepancy
FROM checked_readings
WHERE machine_failure = 0 AND rnf = 1 AND modes_set = 1 OR machine_failure = 1 AND modes_set = 0
