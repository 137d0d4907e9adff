-- Each model's errors on sales of five million or more.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
)
SELECT
    model,
    count(tail_error) AS n_tail,
    100 * n_tail / count(*) AS tail_pct,
    avg(tail_error) AS mae,
    median(tail_error) AS median_abs_error,
    sqrt(avg(tail_error ** 2)) AS rmse
FROM (SELECT model, if(actual_value >= 5000000, abs_error, NULL) AS tail_error FROM scores)
GROUP BY model
