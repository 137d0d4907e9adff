-- The nulls in each feature, in the target and in the flags.
WITH sales AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4,
        2025 - built_year AS age,
        declared_value / built_area < 100 AS low_m2,
        declared_value / ref_value_share < 0.1 AS low_ratio
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
),
nulls_per_column AS (
    SELECT
        count(*) AS n_rows,
        count(*) - count(built_area) AS built_area,
        count(*) - count(cep4) AS cep4,
        count(*) - count(pattern_code) AS pattern_code,
        count(*) - count(age) AS age,
        count(*) - count(ideal_fraction) AS ideal_fraction,
        count(*) - count(declared_value) AS declared_value,
        count(*) - count(low_m2) AS low_m2,
        count(*) - count(low_ratio) AS low_ratio
    FROM sales
)
SELECT column_name, n_null, n_rows, n_null = 0 AS passed
FROM (UNPIVOT nulls_per_column ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_null)
