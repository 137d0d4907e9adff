-- The 30 cheapest purchases under 1000 per square metre.
WITH purchases AS (
    SELECT
        *,
        repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR AS cep8,
        declared_value / built_area AS value_m2,
        declared_value / ref_value_share AS ref_ratio
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
)
SELECT
    row_number() OVER (ORDER BY value_m2, row_id)::INTEGER AS place,
    row_id, cadastre_no, cep8, built_area, declared_value, ref_value_share, value_m2, ref_ratio,
    pattern_code, built_year
FROM purchases
WHERE built_area > 0 AND value_m2 < 1000
QUALIFY place <= 30
