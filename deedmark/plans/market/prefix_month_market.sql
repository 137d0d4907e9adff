-- Sales and medians per postal prefix and month; month 0 is the whole year.
WITH valid_sales AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        month(deal_date)::TINYINT AS deal_month
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
)
SELECT
    cep4,
    coalesce(deal_month, 0)::TINYINT AS deal_month,
    count(*) AS n_sales,
    median(declared_value) AS median_value,
    median(built_area) AS median_area,
    median(declared_value / built_area) FILTER (built_area > 0) AS median_value_m2
FROM valid_sales
WHERE cep IS NOT NULL
GROUP BY cep4, ROLLUP (valid_sales.deal_month)
