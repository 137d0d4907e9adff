-- The 20 three-digit postal prefixes with the most purchases.
WITH purchases AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 3) AS cep3
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, cep3 NULLS FIRST)::INTEGER AS place,
    cep3,
    count(*) AS n_sales
FROM purchases
GROUP BY cep3
QUALIFY place <= 20
