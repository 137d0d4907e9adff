-- The 20 lowest and highest prices per square metre.
WITH purchases AS (
    SELECT
        *,
        repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR AS cep8,
        declared_value / built_area AS value_m2
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
),
entries AS (
    SELECT 'lowest' AS list_name, value_m2 AS sort_key, * FROM purchases
    UNION ALL SELECT 'highest', -value_m2, * FROM purchases
)
SELECT
    list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY sort_key, row_id)::INTEGER AS place,
    row_id, cadastre_no, cep8, built_area, declared_value, value_m2, pattern_code, built_year
FROM entries
WHERE declared_value IS NOT NULL AND built_area > 0
QUALIFY place <= 20
