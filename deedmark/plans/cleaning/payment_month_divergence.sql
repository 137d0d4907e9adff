-- The processed and the valid sales that were paid in another month than their deal.
WITH sales AS (
    SELECT
        *,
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
    count(*) FILTER (month(deal_date) <> source_month) AS n_divergent,
    count(row_id) FILTER (source_month IS NULL) AS n_unknown,
    100 * n_divergent / nullif(n_rows, 0) AS divergent_pct
FROM (VALUES ('processed'), ('valid')) AS populations (population)
LEFT JOIN members USING (population)
GROUP BY population
