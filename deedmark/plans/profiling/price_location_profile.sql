-- The ladder of price per square metre, the effect of minimum prices, and location counts.
WITH purchases AS (
    SELECT
        *,
        repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR AS cep8,
        declared_value / built_area AS value_m2
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
),
rungs AS (
    SELECT
        'value_m2' AS metric,
        list_sort(list(value_m2)) AS sorted,
        unnest([1, 5, 10, 50, 250, 500, 750, 950, 990, 995, 999]) AS level
    FROM purchases
    WHERE built_area > 0 AND declared_value IS NOT NULL
),
minimums AS (
    SELECT
        level,
        (SELECT count(*) FROM purchases) AS n_sales,
        (SELECT count(*) FROM purchases WHERE declared_value >= level) AS remaining
    FROM unnest([1, 1000, 10000, 25000, 50000, 75000, 100000, 125000, 150000]) AS levels (level)
)
SELECT metric, level, sorted[((len(sorted) - 1) * level + 500) // 1000 + 1] AS figure FROM rungs
UNION ALL SELECT 'remaining', level, remaining FROM minimums
UNION ALL SELECT 'removed', level, n_sales - remaining FROM minimums
UNION ALL SELECT 'removed_pct', level, 100 * (n_sales - remaining) / nullif(n_sales, 0) FROM minimums
UNION ALL SELECT 'locations', 3, count(*) FROM (SELECT DISTINCT left(cep8, 3) FROM purchases)
UNION ALL SELECT 'locations', 4, count(*) FROM (SELECT DISTINCT left(cep8, 4) FROM purchases)
UNION ALL SELECT 'locations', 5, count(*) FROM (SELECT DISTINCT left(cep8, 5) FROM purchases)
UNION ALL SELECT 'locations', 8, count(*) FROM (SELECT DISTINCT cep8 FROM purchases)
