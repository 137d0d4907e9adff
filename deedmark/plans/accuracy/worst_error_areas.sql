-- The median area of each model's ten worst errors and of all its scored sales.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY abs_error DESC, score_id) <= 10 AS is_worst
    FROM scores
)
SELECT
    model,
    count(*) FILTER (is_worst) AS n_worst,
    median(built_area) FILTER (is_worst) AS median_area_worst,
    median(built_area) AS median_area_all
FROM ranked
GROUP BY model
