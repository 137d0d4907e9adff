-- Each model's monthly metrics summarised, its wins, and whether it is selected.
WITH scores AS (
    SELECT *, actual_value - predicted_value AS signed_error, abs(signed_error) AS abs_error
    FROM holdout_scores
    WHERE isfinite(actual_value) AND isfinite(predicted_value)
),
monthly AS (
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
),
summary AS (
    SELECT
        model,
        count(*) AS n_months,
        avg(mae) AS mean_mae,
        stddev_pop(mae) AS std_mae,
        min(mae) AS min_mae,
        max(mae) AS max_mae,
        avg(rmse) AS mean_rmse,
        avg(r2) AS mean_r2,
        count(*) FILTER (mae - lowest <= 0.01) AS wins
    FROM monthly JOIN (SELECT month_start, min(mae) AS lowest FROM monthly GROUP BY ALL) USING (month_start)
    GROUP BY model
)
SELECT
    *,
    row_number() OVER (ORDER BY round(mean_mae, 6), model)::INTEGER AS place,
    NOT EXISTS (
        SELECT * FROM summary AS rival WHERE rival.model <> own.model AND rival.mean_mae - own.mean_mae <= 0.01
    ) AS selected
FROM summary AS own
