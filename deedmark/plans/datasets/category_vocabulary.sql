-- The training months' categories, whether they are pooled, and their slots.
WITH model_rows AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        CASE month(deal_date) WHEN 12 THEN 'test' WHEN 11 THEN 'validation' ELSE 'train' END AS split
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
        AND cep IS NOT NULL AND pattern_code IS NOT NULL
        AND built_year IS NOT NULL AND ideal_fraction IS NOT NULL
),
categories AS (
    SELECT 'cep4' AS feature, cep4 AS category, 0 AS number, count(*) AS n_rows
    FROM model_rows WHERE split = 'train' GROUP BY cep4
    UNION ALL
    SELECT 'pattern_code', pattern_code::VARCHAR, pattern_code, count(*)
    FROM model_rows WHERE split = 'train' GROUP BY pattern_code
)
SELECT
    feature,
    category,
    n_rows,
    n_rows < 10 AS pooled,
    least(
        row_number() OVER (PARTITION BY feature ORDER BY n_rows < 10, number, category) - 1,
        count(*) FILTER (n_rows >= 10) OVER (PARTITION BY feature)
    )::INTEGER AS slot
FROM categories
