-- How completely each key field of the purchases is filled.
WITH purchases AS (
    SELECT *
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
),
counts AS (
    SELECT
        count(*) AS n_sales,
        count(declared_value) AS declared_value,
        count(built_area) AS built_area,
        count(district) AS district,
        count(pattern_code) AS pattern_code,
        count(built_year) AS built_year,
        count(ideal_fraction) AS ideal_fraction
    FROM purchases
)
SELECT
    column_name,
    n_filled,
    n_sales - n_filled AS n_null,
    100 * n_filled / greatest(n_sales, 1) AS filled_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_sales) INTO NAME column_name VALUE n_filled)
