SELECT column_name, total_rows, missing_count, 100 * missing_count / nullif(total_rows, 0) AS missing_pct
FROM (UNPIVOT (SELECT count(*) AS total_rows, count(*) - count(COLUMNS(*)) FROM readings)
      ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE missing_count)
