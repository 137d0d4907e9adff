-- The features, target and flags of every sale that has all features and a price.
WITH sales AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        2025 - built_year AS age,
        month(deal_date)::TINYINT AS deal_month,
        declared_value / built_area < 100 AS low_m2,
        declared_value / ref_value_share < 0.1 AS low_ratio
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
)
SELECT
    row_id, built_area, cep4, pattern_code, age, ideal_fraction, deal_month, declared_value,
    low_m2, low_ratio, deal_date
FROM sales
WHERE built_area IS NOT NULL AND cep IS NOT NULL AND pattern_code IS NOT NULL
    AND built_year IS NOT NULL AND ideal_fraction IS NOT NULL AND declared_value IS NOT NULL
