SELECT if(product_type IN ('L', 'M', 'H'), product_type, 'other') AS type_group, count(*) AS total_rows,
       sum(gaps)::BIGINT AS missing_cells, count(*) FILTER (machine_failure = 1) AS failures,
       sum(len(violated))::BIGINT AS bound_violations, count(*) FILTER (inverted) AS inversions,
       bound_violations = 0 AND inversions = 0 AS physics_passed
FROM checked_readings
GROUP BY type_group
