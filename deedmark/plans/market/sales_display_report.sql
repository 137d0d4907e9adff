-- Each valid sale's figures as Brazilian text.
WITH valid_sales AS (
    SELECT
        *,
        repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR AS cep8
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
)
SELECT
    row_id,
    'R$ ' || translate(format('{:,.2f}', declared_value), ',.', '.,') AS value_text,
    'R$ ' || translate(format('{:,.2f}', declared_value / nullif(built_area, 0)), ',.', '.,') AS value_m2_text,
    replace(format('{:,}', round_even(built_area, 0)::BIGINT), ',', '.') || ' m²' AS area_text,
    if(cep BETWEEN 0 AND 99999999, cep8[1:5] || '-' || cep8[6:8], NULL) AS cep_display
FROM valid_sales
