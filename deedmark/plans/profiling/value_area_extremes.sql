-- The 20 cheapest, dearest, smallest and largest purchases.
WITH purchases AS (
    SELECT *
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
),
entries AS (
    SELECT 'lowest_value' AS list_name, declared_value AS sort_key, * FROM purchases
    UNION ALL SELECT 'highest_value', -declared_value, * FROM purchases
    UNION ALL SELECT 'lowest_area', built_area, * FROM purchases
    UNION ALL SELECT 'highest_area', -built_area, * FROM purchases
)
SELECT
    list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY sort_key, row_id)::INTEGER AS place,
    row_id, cadastre_no, district, built_area, declared_value, pattern_code, built_year
FROM entries
WHERE sort_key IS NOT NULL
QUALIFY place <= 20
