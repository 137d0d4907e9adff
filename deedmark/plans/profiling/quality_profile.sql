-- The quantile ladders of price and area, and the coverage of postal codes.
WITH purchases AS (
    SELECT *
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
),
measures AS (
    SELECT 'declared_value' AS metric, list(declared_value) FILTER (declared_value IS NOT NULL) AS found
    FROM purchases
    UNION ALL SELECT 'built_area', list(built_area) FILTER (built_area IS NOT NULL) FROM purchases
),
rungs AS (
    SELECT metric, list_sort(found) AS sorted, unnest([1, 5, 10, 50, 250, 500, 750, 950, 990, 995, 999]) AS level
    FROM measures
)
SELECT metric, level, sorted[((len(sorted) - 1) * level + 500) // 1000 + 1] AS figure FROM rungs
UNION ALL SELECT 'sales', 0, count(*) FROM purchases
UNION ALL SELECT 'cep_filled', 0, count(cep) FROM purchases
UNION ALL SELECT 'cep_filled_pct', 0, 100 * count(cep) / nullif(count(*), 0) FROM purchases
UNION ALL SELECT 'cep_distinct', 0, count(DISTINCT cep) FROM purchases
