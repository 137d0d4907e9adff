-- The processed sales once all guides have arrived.
WITH sales AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        2025 - built_year AS age,
        declared_value / built_area AS value_m2,
        declared_value / built_area < 100 AS low_m2,
        declared_value / ref_value_share < 0.1 AS low_ratio
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
)
SELECT row_id, source_month, deal_date, declared_value, cep4, age, value_m2, low_m2, low_ratio
FROM sales
