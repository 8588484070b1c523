WITH layout AS (
    SELECT feature, count(*) AS n, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
           if(iqr = 0, 1, ceil((hi - lo) / (2 * iqr * pow(n, -1 / 3)))) AS bins,
           if(hi = lo, 1, (hi - lo) / bins) AS bin_width
    FROM feature_values
    WHERE feature_no <= 6
    GROUP BY feature)
SELECT feature, bin_no, lo + bin_no * bin_width AS bin_start, bin_width, count(*) AS value_count,
       count(*) / (n * bin_width) AS density
FROM (SELECT *, least(bins - 1, floor((x - lo) / bin_width))::BIGINT AS bin_no
      FROM feature_values JOIN layout USING (feature))
GROUP BY feature, bin_no, lo, bin_width, n
