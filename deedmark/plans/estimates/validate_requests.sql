-- Each request's outcome and normalised fields.
WITH requests AS (
    SELECT DISTINCT
        *,
        regexp_replace(cep_text, '[^0-9]', '', 'g') AS cep_digits,
        CASE
            WHEN pattern_code IS NULL THEN 'pattern'
            WHEN (length(cep_digits) = 8) IS NOT TRUE THEN 'cep'
            WHEN (built_area BETWEEN 1 AND 3000) IS NOT TRUE THEN 'area'
            WHEN (built_year BETWEEN 1919 AND 2025) IS NOT TRUE THEN 'year'
            WHEN (ideal_fraction BETWEEN 0.0001 AND 1) IS NOT TRUE THEN 'fraction'
            ELSE 'ok'
        END AS outcome
    FROM estimate_requests
)
SELECT
    request_id,
    outcome,
    cep_digits,
    if(length(cep_digits) = 8, cep_digits[1:5] || '-' || cep_digits[6:8], NULL) AS cep_display,
    if(length(cep_digits) = 8, cep_digits[1:4], NULL) AS cep4,
    if(outcome = 'ok', 2025 - built_year, NULL) AS age
FROM requests
