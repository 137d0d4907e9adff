-- The year's whole-apartment purchases with their derived columns.
WITH sales AS (
    SELECT
        *,
        repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR AS cep8,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        2025 - built_year AS age,
        declared_value / built_area AS value_m2,
        declared_value / ref_value_share AS ref_ratio,
        declared_value / built_area < 100 AS low_m2,
        declared_value / ref_value_share < 0.1 AS low_ratio
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
)
SELECT
    row_id, deal_date, declared_value, cep8, cep4, age, value_m2, ref_ratio, low_m2, low_ratio,
    coalesce(length(cep8) > 8, false) AS bad_cep,
    coalesce(age < 0, true) AS bad_age
FROM sales
