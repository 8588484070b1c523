SELECT record_id, batch_id, len(bad)::INT AS bad_count, array_to_string(bad, ',') AS bad_fields
FROM feed_records
WHERE len(bad) > 0
