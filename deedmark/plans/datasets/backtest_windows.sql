-- The five expanding windows and their rows.
WITH model_rows AS (
    SELECT *
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
        AND cep IS NOT NULL AND pattern_code IS NOT NULL
        AND built_year IS NOT NULL AND ideal_fraction IS NOT NULL
),
windows AS (
    SELECT
        number::TINYINT AS deal_month,
        make_date(2025, number, 1) AS validation_start,
        make_date(2025, number + 1, 1) AS validation_end
    FROM range(7, 12) AS numbers (number)
)
SELECT
    *,
    (SELECT count(*) FROM model_rows WHERE month(deal_date) < deal_month) AS n_train,
    (SELECT count(*) FROM model_rows WHERE month(deal_date) = deal_month) AS n_validation
FROM windows
