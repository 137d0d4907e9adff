-- The valid sales per deal month and price band once all guides have arrived.
WITH valid_sales AS (
    SELECT
        *,
        month(deal_date)::TINYINT AS deal_month,
        CASE
            WHEN declared_value <= 300000 THEN 1
            WHEN declared_value <= 500000 THEN 2
            WHEN declared_value <= 1000000 THEN 3
            WHEN declared_value <= 2000000 THEN 4
            WHEN declared_value <= 5000000 THEN 5
            ELSE 6
        END AS price_band
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
)
SELECT deal_month, price_band, count(*) AS n_sales, count(*) FILTER (source_month > deal_month) AS n_paid_later
FROM valid_sales
GROUP BY ALL
