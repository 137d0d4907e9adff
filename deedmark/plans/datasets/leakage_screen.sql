-- Each numeric candidate's correlation with the price of valid sales.
WITH valid_sales AS (
    SELECT
        *,
        2025 - built_year AS age,
        month(deal_date)::TINYINT AS deal_month,
        declared_value / built_area AS value_m2,
        declared_value / ref_value_share AS ref_ratio
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
),
candidates AS (
    SELECT unnest(['built_area', 'age', 'ideal_fraction', 'deal_month']) AS candidate, false AS blocked
    UNION ALL
    SELECT unnest(['ref_value', 'ref_value_share', 'tax_base', 'financed_value', 'value_m2', 'ref_ratio']), true
),
pairs AS (
    UNPIVOT valid_sales
    ON built_area, age, ideal_fraction, deal_month,
        ref_value, ref_value_share, tax_base, financed_value, value_m2, ref_ratio
    INTO NAME candidate VALUE figure
)
SELECT
    candidate,
    blocked,
    count(figure) AS n_rows,
    CASE
        WHEN count(DISTINCT figure) > 1 AND count(DISTINCT declared_value) > 1 THEN corr(figure, declared_value)
    END AS correlation
FROM candidates LEFT JOIN (SELECT * FROM pairs WHERE isfinite(figure)) USING (candidate)
GROUP BY candidate, blocked
