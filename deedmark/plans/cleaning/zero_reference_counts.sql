-- The processed and the valid sales with a reference value of zero.
WITH sales AS (
    SELECT
        *,
        declared_value / ref_value_share AS ref_ratio,
        NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1) AS is_valid
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
),
members AS (
    SELECT 'processed' AS population, * FROM sales
    UNION ALL SELECT 'valid', * FROM sales WHERE is_valid
)
SELECT
    population,
    count(row_id) AS n_rows,
    count(*) FILTER (ref_value_share = 0) AS n_zero_reference,
    count(*) FILTER (ref_value_share = 0 AND isinf(ref_ratio)) AS n_infinite_ratio,
    count(*) FILTER (isnan(ref_ratio)) AS n_nan_ratio
FROM (VALUES ('processed'), ('valid')) AS populations (population)
LEFT JOIN members USING (population)
GROUP BY population
