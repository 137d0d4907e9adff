-- The guides that survive, and are lost at, each selection step.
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
    step_no,
    step_name,
    (SELECT count(*) FROM graded WHERE last_step >= step_no) AS n_rows,
    (SELECT count(*) FROM graded WHERE last_step = step_no - 1) AS n_dropped
FROM (
    VALUES (1, 'all'), (2, 'purchase'), (3, 'apartment'), (4, 'full_transfer'), (5, 'year'), (6, 'valid')
) AS steps (step_no, step_name)
