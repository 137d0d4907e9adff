-- Each model's MAE per building pattern.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
)
SELECT
    model,
    row_number() OVER (PARTITION BY model ORDER BY avg(abs_error) DESC, pattern_code NULLS FIRST)::INTEGER AS place,
    pattern_code,
    count(*) AS n_rows,
    avg(abs_error) AS mae
FROM scores
GROUP BY model, pattern_code
