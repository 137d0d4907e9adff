-- Each model's 20 largest errors.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
)
SELECT
    model,
    row_number() OVER (PARTITION BY model ORDER BY abs_error DESC, score_id)::INTEGER AS place,
    score_id, cep4, built_area, pattern_code, age, ideal_fraction,
    actual_value, predicted_value, signed_error, abs_error
FROM scores
QUALIFY place <= 20
