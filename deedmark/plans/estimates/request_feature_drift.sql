-- Per feature, the distance between the training sales and the accepted requests.
WITH train AS (
    SELECT *, left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
        AND cep IS NOT NULL AND pattern_code IS NOT NULL
        AND built_year IS NOT NULL AND ideal_fraction IS NOT NULL
),
requests AS (
    SELECT DISTINCT *, left(regexp_replace(cep_text, '[^0-9]', '', 'g'), 4) AS cep4
    FROM estimate_requests
    WHERE pattern_code IS NOT NULL AND length(regexp_replace(cep_text, '[^0-9]', '', 'g')) = 8
        AND built_area BETWEEN 1 AND 3000 AND built_year BETWEEN 1919 AND 2025
        AND ideal_fraction BETWEEN 0.0001 AND 1
),
features AS (
    SELECT
        unnest(['built_area', 'age', 'ideal_fraction', 'pattern_code', 'cep4']) AS feature,
        (SELECT count(*) FROM train) AS n_train,
        (SELECT count(*) FROM requests) AS n_requests
),
sides AS (
    SELECT true AS is_sale, built_area, built_year, ideal_fraction, pattern_code, cep4 FROM train
    UNION ALL
    SELECT false, built_area, built_year, ideal_fraction, pattern_code, cep4 FROM requests
),
gaps AS (
    SELECT
        feature,
        CASE feature
            WHEN 'built_area' THEN built_area
            WHEN 'age' THEN 2025 - built_year
            WHEN 'ideal_fraction' THEN ideal_fraction
        END AS number,
        CASE feature WHEN 'pattern_code' THEN pattern_code::VARCHAR WHEN 'cep4' THEN cep4 END AS category,
        count(*) FILTER (is_sale) / max(n_train) - count(*) FILTER (NOT is_sale) / max(n_requests) AS gap
    FROM sides, features
    WHERE n_train > 0 AND n_requests > 0
    GROUP BY ALL
),
distances AS (
    SELECT feature, if(feature IN ('pattern_code', 'cep4'), sum(abs(gap)) / 2, max(abs(gap_so_far))) AS distance
    FROM (SELECT *, sum(gap) OVER (PARTITION BY feature ORDER BY number) AS gap_so_far FROM gaps)
    GROUP BY feature
)
SELECT feature, n_train, n_requests, distance
FROM features LEFT JOIN distances USING (feature)
