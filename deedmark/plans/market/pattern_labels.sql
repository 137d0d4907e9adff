-- The grade and the readable label of each pattern among the valid sales.
WITH valid_sales AS (
    SELECT *
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
),
patterns AS (
    SELECT
        pattern_code,
        'Padrão ' || ['A', 'B', 'C', 'D', 'E', 'F'][(pattern_code % 10 + 10) % 10 + 1] AS grade,
        regexp_replace(
            nullif(max(pattern_desc), ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
        ) AS description
    FROM valid_sales
    WHERE pattern_code IS NOT NULL
    GROUP BY pattern_code
)
SELECT pattern_code, grade, concat_ws(' — ', pattern_code, grade, description) AS label
FROM patterns
