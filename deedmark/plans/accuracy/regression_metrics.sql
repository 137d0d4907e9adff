-- Each logged model's usable and skipped rows and its metrics.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
),
logged AS (
    SELECT model, count(*) AS n_logged FROM holdout_scores GROUP BY model
)
SELECT
    model,
    count(score_id) AS n_rows,
    n_logged - n_rows AS n_skipped,
    avg(abs_error) AS mae,
    sqrt(avg(abs_error ** 2)) AS rmse,
    if(count(DISTINCT actual_value) > 1, 1 - avg(abs_error ** 2) / var_pop(actual_value), NULL) AS r2,
    median(abs_error) AS median_abs_error
FROM logged LEFT JOIN scores USING (model)
GROUP BY model, n_logged
