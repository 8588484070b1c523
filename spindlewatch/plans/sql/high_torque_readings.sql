SELECT udi, rotational_speed_rpm, torque_nm, machine_failure,
       quantile_cont(torque_nm, 0.99::DOUBLE) OVER () AS torque_p99
FROM telemetry
WHERE isfinite(torque_nm)
QUALIFY torque_nm > torque_p99
