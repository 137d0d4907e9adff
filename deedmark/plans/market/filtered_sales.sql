-- Each saved filter with each valid sale that it selects.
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
matches AS (
    SELECT filter_id, valid_sales.*
    FROM saved_filters JOIN valid_sales
        ON (min_area IS NULL OR built_area >= min_area)
        AND (max_area IS NULL OR built_area <= max_area)
        AND (price_above IS NULL OR declared_value > price_above)
        AND (price_up_to IS NULL OR declared_value <= price_up_to)
        AND (coalesce(len(months), 0) = 0 OR list_contains(months, deal_month))
        AND (coalesce(len(patterns), 0) = 0 OR list_contains(patterns, pattern_code))
        AND (coalesce(len(prefixes), 0) = 0 OR list_contains(prefixes, cep4))
)
SELECT filter_id, row_id, deal_month, cep4, pattern_code, built_area, declared_value
FROM matches
