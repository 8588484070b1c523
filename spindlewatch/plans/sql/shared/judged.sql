-- The logged predictions whose outcome, class and probability are known.
SELECT * FROM holdout_scores WHERE actual IN (0, 1) AND predicted IN (0, 1) AND isfinite(probability)
