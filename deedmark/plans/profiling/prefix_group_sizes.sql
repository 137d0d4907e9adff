-- The distribution of purchases per four-digit postal prefix.
WITH purchases AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
)
SELECT
    count(*) AS n_groups,
    min(size) AS min_size,
    median(size::DOUBLE) AS median_size,
    avg(size) AS mean_size,
    max(size) AS max_size,
    count(*) FILTER (size < 5) AS under_5,
    count(*) FILTER (size < 10) AS under_10,
    count(*) FILTER (size < 20) AS under_20,
    count(*) FILTER (size < 50) AS under_50
FROM (SELECT count(*) AS size FROM purchases GROUP BY cep4)
