SELECT (row_number() OVER (ORDER BY failure_probability DESC, machine_id))::INT AS priority_no, *
FROM latest_states
QUALIFY priority_no <= 100
