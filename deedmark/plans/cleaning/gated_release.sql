-- Each workbook's first failed gate, with its faults and sales.
WITH monthly AS (
    SELECT
        *,
        list_position([
            'JAN-2025', 'FEV-2025', 'MAR-2025', 'ABR-2025', 'MAI-2025', 'JUN-2025',
            'JUL-2025', 'AGO-2025', 'SET-2025', 'OUT-2025', 'NOV-2025', 'DEZ-2025'
        ], sheet_name)::TINYINT AS source_month,
        [
            'cadastre_no', 'street', 'street_no', 'complement', 'district', 'landmark', 'cep',
            'nature', 'declared_value', 'deal_date', 'ref_value', 'share_pct', 'ref_value_share',
            'tax_base', 'financing_type', 'financed_value', 'registry_office', 'registry_no',
            'cadastre_status', 'land_area', 'frontage', 'ideal_fraction', 'built_area', 'use_code',
            'use_desc', 'pattern_code', 'pattern_desc', 'built_year'
        ] AS official,
        [name FOR name IN header IF name IS NULL OR NOT starts_with(name, '__UNNAMED__')] AS headings,
        headings IS NOT DISTINCT FROM official AS passes
    FROM sheets
    WHERE source_month IS NOT NULL
),
accepted AS (
    SELECT *
    FROM monthly
    WHERE workbook_id IN (
        SELECT workbook_id FROM monthly GROUP BY ALL HAVING count(DISTINCT source_month) = 12 AND bool_and(passes)
    )
),
parsed AS (
    SELECT
        *,
        [
            if(regexp_full_match(cell, '-?[0-9]+([.]0+)?'), TRY_CAST(split_part(cell, '.', 1) AS BIGINT), NULL)
            FOR cell IN cells
        ] AS wholes,
        [
            if(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?'), TRY_CAST(cell AS DOUBLE), NULL)
            FOR cell IN cells
        ] AS numbers,
        [if(TRY_CAST(cell AS DATE)::VARCHAR = cell AND length(cell) = 10, cell::DATE, NULL) FOR cell IN cells] AS dates
    FROM sheet_rows JOIN accepted USING (sheet_id)
),
interim AS (
    SELECT
        sheet_row_id,
        workbook_id,
        source_month,
        wholes[list_position(header, 'cep')] AS cep,
        cells[list_position(header, 'nature')] AS nature,
        numbers[list_position(header, 'declared_value')] AS declared_value,
        dates[list_position(header, 'deal_date')] AS deal_date,
        numbers[list_position(header, 'share_pct')] AS share_pct,
        numbers[list_position(header, 'built_area')] AS built_area,
        numbers[list_position(header, 'ideal_fraction')] AS ideal_fraction,
        wholes[list_position(header, 'use_code')] AS use_code,
        wholes[list_position(header, 'built_year')] AS built_year
    FROM parsed
),
sales AS (
    SELECT
        workbook_id,
        count(*) AS n_sales,
        count(*) FILTER (
            (built_year <= 2025 AND (cep IS NULL OR cep BETWEEN -9999999 AND 99999999)) IS NOT TRUE
        ) AS unclean,
        count(*) FILTER (
            (cep IS NOT NULL AND declared_value > 0 AND built_area > 0 AND ideal_fraction > 0 AND ideal_fraction <= 1)
            IS NOT TRUE
        ) AS impossible
    FROM interim
    WHERE nature = '1.Compra e venda' AND use_code = 20 AND abs(share_pct - 100) < 1e-9
        AND year(deal_date) = 2025
    GROUP BY workbook_id
),
months AS (
    SELECT
        workbook_id,
        (SELECT 12 - count(DISTINCT source_month) FROM monthly WHERE workbook_id = w.workbook_id AND passes) AS unsound,
        (SELECT 12 - count(DISTINCT source_month) FROM interim WHERE workbook_id = w.workbook_id) AS unfilled
    FROM (SELECT DISTINCT workbook_id FROM sheets) w
),
judged AS (
    SELECT
        *,
        CASE
            WHEN unsound > 0 THEN 'ingest'
            WHEN unfilled > 0 THEN 'interim'
            WHEN n_sales IS NULL OR unclean > 0 THEN 'clean'
            WHEN impossible > 0 THEN 'processed'
            ELSE 'released'
        END AS outcome
    FROM months LEFT JOIN sales USING (workbook_id)
)
SELECT
    workbook_id,
    outcome,
    CASE outcome
        WHEN 'ingest' THEN unsound WHEN 'interim' THEN unfilled WHEN 'clean' THEN coalesce(unclean, 0) ELSE impossible
    END AS n_faults,
    if(outcome IN ('ingest', 'interim'), NULL, coalesce(n_sales, 0)) AS n_sales
FROM judged
