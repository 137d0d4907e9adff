-- The training and validation rows.
WITH model_rows AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        2025 - built_year AS age,
        CASE month(deal_date) WHEN 12 THEN 'test' WHEN 11 THEN 'validation' ELSE 'train' END AS split
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
        AND cep IS NOT NULL AND pattern_code IS NOT NULL
        AND built_year IS NOT NULL AND ideal_fraction IS NOT NULL
)
SELECT row_id, split, built_area, cep4, pattern_code, age, ideal_fraction, declared_value
FROM model_rows
WHERE split <> 'test'
