WITH binned AS (
    SELECT *, count(*) OVER side AS group_rows, min(raw_score) OVER side AS lo, max(raw_score) OVER side AS hi,
           if(is_anomaly, 20, 30) AS bins, (hi - lo) / bins / score_range AS bin_width,
           if(hi = lo, 0, least(bins - 1, floor(bins * (raw_score - lo) / (hi - lo))))::INT AS bin_no,
           (lo - score_min) / score_range + bin_no * bin_width AS bin_start
    FROM flagged_scores
    WINDOW side AS (PARTITION BY detector, is_anomaly))
SELECT detector, anomaly_label, bin_no, bin_start, bin_width, count(*) AS row_count,
       count(*) / nullif(group_rows * bin_width, 0) AS density
FROM binned
GROUP BY detector, anomaly_label, bin_no, bin_start, bin_width, group_rows
