-- The purchases per pattern and description, most frequent first.
WITH purchases AS (
    SELECT *
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, pattern_code NULLS FIRST, pattern_desc NULLS FIRST)::INTEGER AS place,
    pattern_code, pattern_desc,
    count(*) AS n_sales
FROM purchases
GROUP BY pattern_code, pattern_desc
