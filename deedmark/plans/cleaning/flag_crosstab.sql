-- The sales per combination of the two anomaly flags.
WITH sales AS (
    SELECT
        *,
        declared_value / built_area AS value_m2,
        declared_value / ref_value_share AS ref_ratio
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
)
SELECT
    CASE WHEN value_m2 IS NULL THEN 'unknown' WHEN value_m2 < 100 THEN 'yes' ELSE 'no' END AS low_m2,
    CASE WHEN ref_ratio IS NULL THEN 'unknown' WHEN ref_ratio < 0.1 THEN 'yes' ELSE 'no' END AS low_ratio,
    count(*) AS n_rows,
    low_m2 = 'no' AND low_ratio = 'no' AS kept
FROM sales
GROUP BY low_m2, low_ratio
