-- Selection counts of the guides, and price and area statistics of the purchases.
WITH purchases AS (
    SELECT *
    FROM guides
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
)
SELECT
    (SELECT count(*) FROM guides) AS all_rows,
    (SELECT count(*) FROM guides WHERE nature = '1.Compra e venda') AS purchase_rows,
    (SELECT count(*) FROM guides WHERE use_code = 20) AS apartment_rows,
    (SELECT count(*) FROM guides WHERE nature = '1.Compra e venda' AND use_code = 20) AS apartment_purchase_rows,
    count(*) AS sale_rows,
    min(declared_value) AS min_value,
    median(declared_value) AS median_value,
    mean(declared_value) AS mean_value,
    max(declared_value) AS max_value,
    min(built_area) AS min_area,
    median(built_area) AS median_area,
    mean(built_area) AS mean_area,
    max(built_area) AS max_area,
    count(DISTINCT district) AS district_count,
    count(*) FILTER (declared_value IS NULL OR declared_value <= 0) AS bad_value,
    count(*) FILTER (built_area IS NULL OR built_area <= 0) AS bad_area
FROM purchases
