-- Size, variety and medians of the five datasets.
WITH market AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        CASE month(deal_date) WHEN 12 THEN 'test' WHEN 11 THEN 'validation' ELSE 'train' END AS split,
        cep IS NOT NULL AND pattern_code IS NOT NULL
            AND built_year IS NOT NULL AND ideal_fraction IS NOT NULL AS is_complete
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
),
members AS (
    SELECT *, unnest(if(is_complete, ['market', 'production', split], ['market'])) AS dataset FROM market
),
datasets AS (
    SELECT unnest(['market', 'production', 'train', 'validation', 'test']) AS dataset
)
SELECT
    dataset,
    count(row_id) AS n_rows,
    count(DISTINCT pattern_code) AS n_patterns,
    count(DISTINCT cep4) AS n_prefixes,
    median(declared_value) AS median_value,
    median(built_area) AS median_area,
    median(declared_value / built_area) FILTER (built_area > 0) AS median_value_m2
FROM datasets LEFT JOIN members USING (dataset)
GROUP BY dataset
