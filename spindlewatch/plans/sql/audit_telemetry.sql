SELECT count(*) AS total_rows,
       coalesce(sum(gaps), 0)::BIGINT AS missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS duplicate_rows,
       count(*) - count(DISTINCT [udi]) AS duplicate_udi,
       count(*) - count(DISTINCT [product_id]) AS duplicate_product_id,
       count(*) FILTER (machine_failure = 0) AS normals,
       count(*) FILTER (machine_failure = 1) AS failures,
       round_even(normals / greatest(failures, 1) * 100, 0) / 100 AS imbalance_ratio,
       count(*) FILTER (modes_set > 0) AS rows_with_mode,
       count(*) FILTER (machine_failure = 0 AND rnf = 1 AND modes_set = 1) AS rnf_only,
       count(*) FILTER (machine_failure = 1 AND modes_set = 0) AS failure_without_mode,
       coalesce(sum(len(violated)), 0)::BIGINT AS bound_violations,
       count(*) FILTER (inverted) AS inversions,
       bound_violations = 0 AND inversions = 0 AS physics_passed
FROM checked_readings
