-- The numeric features, standardised by the training months.
WITH model_rows AS (
    SELECT
        *,
        2025 - built_year AS age,
        month(deal_date)::TINYINT AS deal_month,
        CASE month(deal_date) WHEN 12 THEN 'test' WHEN 11 THEN 'validation' ELSE 'train' END AS split
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
        AND cep IS NOT NULL AND pattern_code IS NOT NULL
        AND built_year IS NOT NULL AND ideal_fraction IS NOT NULL
),
figures AS (
    UNPIVOT (SELECT * FROM model_rows WHERE split <> 'test')
    ON built_area, age, ideal_fraction, deal_month
    INTO NAME feature VALUE figure
),
moments AS (
    SELECT feature, avg(figure) AS centre, if(count(DISTINCT figure) > 1, stddev_pop(figure), 1) AS spread
    FROM figures
    WHERE split = 'train'
    GROUP BY feature
)
SELECT
    row_id,
    split,
    max((figure - centre) / spread) FILTER (feature = 'built_area') AS area_z,
    max((figure - centre) / spread) FILTER (feature = 'age') AS age_z,
    max((figure - centre) / spread) FILTER (feature = 'ideal_fraction') AS fraction_z,
    max((figure - centre) / spread) FILTER (feature = 'deal_month') AS month_z
FROM figures LEFT JOIN moments USING (feature)
GROUP BY row_id, split
