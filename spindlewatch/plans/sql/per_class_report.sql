WITH classes AS (
    SELECT model_name, positive::TEXT AS report_line,
           coalesce(avg((actual = positive)::INT) FILTER (predicted = positive), 0) AS precision,
           coalesce(avg((predicted = positive)::INT) FILTER (actual = positive), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score,
           count(*) FILTER (actual = positive) AS support, avg((actual = predicted)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS positive FROM judged)
    GROUP BY model_name, positive)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
