-- The upper quantiles of each model's prices and absolute errors.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
),
rungs AS (
    SELECT
        model,
        unnest([500, 750, 900, 950, 990, 995, 999]) AS permille,
        list_sort(list(actual_value)) AS prices,
        list_sort(list(abs_error)) AS errors
    FROM scores
    GROUP BY model
)
SELECT
    model,
    permille,
    prices[((len(prices) - 1) * permille + 500) // 1000 + 1] AS actual_quantile,
    errors[((len(errors) - 1) * permille + 500) // 1000 + 1] AS error_quantile
FROM rungs
