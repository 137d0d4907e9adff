-- Sales before and after excluding anomalies, per month and, as month 0, in the year.
WITH sales AS (
    SELECT
        *,
        NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1) AS is_valid
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
)
SELECT
    coalesce(month(deal_date), 0)::TINYINT AS deal_month,
    count(*) AS n_sales,
    count(*) FILTER (is_valid) AS n_valid,
    n_sales - n_valid AS n_removed,
    min(deal_date) FILTER (is_valid) AS first_date,
    max(deal_date) FILTER (is_valid) AS last_date,
    round_even(10000 * n_valid / (SELECT nullif(count(*), 0) FROM sales WHERE is_valid), 0) / 100 AS pct
FROM sales
GROUP BY ROLLUP (month(deal_date))
