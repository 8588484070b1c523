WITH names AS (
    SELECT unnest(['air_temp_k', 'process_temp_k', 'rotational_speed_rpm', 'torque_nm', 'tool_wear_min',
                   'machine_failure']) AS name, unnest(range(1, 7)) AS i),
firsts AS (
    SELECT [air_temp_k, process_temp_k, rotational_speed_rpm, torque_nm, tool_wear_min, machine_failure] AS x,
           unnest(range(1, 7)) AS i
    FROM reading_features),
pairs AS (SELECT *, unnest(range(1, i + 1)) AS j FROM firsts)
SELECT a.name AS row_name, b.name AS column_name, count(x[a.i] + x[b.i]) AS pair_count,
       nullif(corr(x[a.i], x[b.i]), 'NaN'::DOUBLE) AS correlation
FROM names a JOIN names b ON b.i <= a.i LEFT JOIN pairs ON pairs.i = a.i AND pairs.j = b.i
GROUP BY ALL
