-- The choices and area limits that the valid sales offer to a filter.
WITH valid_sales AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        month(deal_date)::TINYINT AS deal_month
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
),
choices AS (
    SELECT 'month' AS option_kind, deal_month::VARCHAR AS option_value FROM valid_sales
    UNION SELECT 'pattern', pattern_code::VARCHAR FROM valid_sales
    UNION SELECT 'cep4', cep4 FROM valid_sales
    UNION SELECT 'min_area', trunc(min(built_area))::HUGEINT::VARCHAR FROM valid_sales
    UNION SELECT 'max_area', trunc(max(built_area))::HUGEINT::VARCHAR FROM valid_sales
)
SELECT *
FROM choices
WHERE option_value IS NOT NULL
