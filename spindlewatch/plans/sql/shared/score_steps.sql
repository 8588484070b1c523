-- Each model's distinct probabilities from the top, with the alerts down to them.
SELECT model_name, probability AS threshold, sum(1 - actual) AS normals, sum(actual) AS failures,
       row_number() OVER from_top AS step_no,
       (sum(sum(1 - actual)) OVER from_top)::BIGINT AS fp, (sum(sum(actual)) OVER from_top)::BIGINT AS tp,
       sum(sum(1 - actual)) OVER model AS all_normals, sum(sum(actual)) OVER model AS all_failures
FROM judged
GROUP BY model_name, probability
WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY probability DESC)
