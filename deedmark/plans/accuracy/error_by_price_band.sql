-- Each model's MAE per band of the actual price.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
)
SELECT
    model,
    CASE
        WHEN actual_value < 300000 THEN 1
        WHEN actual_value < 500000 THEN 2
        WHEN actual_value < 1000000 THEN 3
        WHEN actual_value < 2000000 THEN 4
        WHEN actual_value < 5000000 THEN 5
        ELSE 6
    END AS error_band,
    count(*) AS n_rows,
    avg(abs_error) AS mae,
    row_number() OVER (PARTITION BY model ORDER BY mae, error_band)::INTEGER AS place
FROM scores
GROUP BY model, error_band
