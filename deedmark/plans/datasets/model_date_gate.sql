-- The whole-apartment purchases without a deal date in the year.
SELECT row_id, deal_date, if(deal_date IS NULL, 'null_date', 'outside_year') AS reason
FROM guides
WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
    AND year(deal_date) IS DISTINCT FROM 2025
