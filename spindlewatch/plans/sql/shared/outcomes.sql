-- A udi failed if any of its labelled readings did.
SELECT udi, max(machine_failure) AS machine_failure FROM telemetry WHERE machine_failure IN (0, 1) GROUP BY udi
