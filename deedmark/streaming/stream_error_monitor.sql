-- Each model's monthly metrics once all scores are logged.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
)
SELECT
    model,
    date_trunc('month', deal_date)::DATE AS month_start,
    count(*) AS n_rows,
    avg(abs_error) AS mae,
    sqrt(avg(abs_error ** 2)) AS rmse,
    if(count(DISTINCT actual_value) > 1, 1 - avg(abs_error ** 2) / var_pop(actual_value), NULL) AS r2
FROM scores
WHERE deal_date IS NOT NULL
GROUP BY model, month_start
