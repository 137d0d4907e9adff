-- How often, and by how much on average, each model is too high or too low.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
)
SELECT
    model,
    count(*) AS n_rows,
    count(*) FILTER (signed_error < 0) AS n_above,
    count(*) FILTER (signed_error > 0) AS n_below,
    count(*) FILTER (signed_error = 0) AS n_equal,
    100 * n_above / n_rows AS above_pct,
    100 * n_below / n_rows AS below_pct,
    avg(signed_error) AS mean_signed_error
FROM scores
GROUP BY model
