-- The 50 most frequent district names that look like a building's.
WITH purchases AS (
    SELECT *
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, district)::INTEGER AS place,
    district,
    count(*) AS n_sales
FROM purchases
WHERE regexp_matches(upper(district), 'TORRE|BLOCO|EDIFICIO|EDIFÍCIO|APTO|APART|COND')
GROUP BY district
QUALIFY place <= 50
