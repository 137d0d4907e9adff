-- Each payment month's selection funnel once all guides have arrived.
WITH graded AS (
    SELECT
        source_month,
        CASE
            WHEN (nature = '1.Compra e venda') IS NOT TRUE THEN 1
            WHEN (use_code = 20) IS NOT TRUE THEN 2
            WHEN (abs(share_pct - 100) < 1e-9) IS NOT TRUE THEN 3
            WHEN (year(deal_date) = 2025) IS NOT TRUE THEN 4
            WHEN (declared_value / built_area < 100 OR declared_value / ref_value_share < 0.1) IS NOT FALSE THEN 5
            ELSE 6
        END AS last_step
    FROM guides
)
SELECT
    coalesce(source_month, 0)::TINYINT AS source_month,
    count(*) AS n_all,
    count(*) FILTER (last_step >= 2) AS n_purchase,
    count(*) FILTER (last_step >= 3) AS n_apartment,
    count(*) FILTER (last_step >= 4) AS n_full_transfer,
    count(*) FILTER (last_step >= 5) AS n_year,
    count(*) FILTER (last_step >= 6) AS n_valid
FROM graded
GROUP BY ALL
