-- The purchases under each candidate anomaly limit, and figures on years and fractions.
WITH purchases AS (
    SELECT
        *,
        declared_value / built_area AS value_m2,
        declared_value / ref_value_share AS ref_ratio
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
),
figures AS (
    SELECT 'below_m2' AS metric, level, (SELECT count(*) FROM purchases WHERE value_m2 < level)::DOUBLE AS figure
    FROM unnest([100, 250, 500, 750, 1000, 1250, 1500, 1750, 2000]) AS levels (level)
    UNION ALL
    SELECT 'below_ratio', level, (SELECT count(*) FROM purchases WHERE ref_ratio < level / 100)
    FROM unnest([1, 5, 10, 25, 50, 75]) AS levels (level)
    UNION ALL SELECT 'sales', 0, count(*) FROM purchases
    UNION ALL SELECT 'future_year', 0, count(*) FROM purchases WHERE built_year > 2025
    UNION ALL
    SELECT 'bad_fraction', 0, count(*)
    FROM purchases
    WHERE ideal_fraction IS NULL OR ideal_fraction <= 0 OR ideal_fraction > 1
    UNION ALL SELECT 'min_year', 0, min(built_year) FROM purchases
    UNION ALL SELECT 'median_year', 0, median(built_year::DOUBLE) FROM purchases
    UNION ALL SELECT 'max_year', 0, max(built_year) FROM purchases
)
SELECT *, if(metric LIKE 'below%', 100 * figure / (SELECT nullif(count(*), 0) FROM purchases), NULL) AS pct
FROM figures
