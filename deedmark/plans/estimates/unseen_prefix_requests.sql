-- The requests for a postal prefix that no valid sale has.
WITH valid_sales AS (
    SELECT
        *,
        left(repeat('0', 8 - length(cep::VARCHAR)) || cep::VARCHAR, 4) AS cep4
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
        AND NOT (declared_value / built_area < 100) AND NOT (declared_value / ref_value_share < 0.1)
),
requests AS (
    SELECT DISTINCT request_id, regexp_replace(cep_text, '[^0-9]', '', 'g') AS cep_digits
    FROM estimate_requests
)
SELECT request_id, cep_digits[1:4] AS cep4
FROM requests
WHERE length(cep_digits) = 8
    AND NOT EXISTS (SELECT * FROM valid_sales WHERE valid_sales.cep4 = cep_digits[1:4])
