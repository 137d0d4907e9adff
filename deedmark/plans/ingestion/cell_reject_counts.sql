-- Per sound sheet and typed column, the cells that fit, are empty or are rejected.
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
    FROM sheet_rows JOIN monthly USING (sheet_id)
),
per_column AS (
    SELECT *, unnest(official) AS column_name FROM parsed WHERE passes
),
checked AS (
    SELECT
        sheet_id,
        column_name,
        list_position(header, column_name) AS spot,
        cells[spot] IS NULL AS is_empty,
        CASE
            WHEN column_name IN (
                'cadastre_no', 'street_no', 'cep', 'registry_no', 'use_code', 'pattern_code',
                'built_year'
            ) THEN wholes[spot] IS NOT NULL
            WHEN column_name IN (
                'declared_value', 'ref_value', 'share_pct', 'ref_value_share', 'tax_base',
                'financed_value', 'land_area', 'frontage', 'ideal_fraction', 'built_area'
            ) THEN numbers[spot] IS NOT NULL
            WHEN column_name = 'deal_date' THEN dates[spot] IS NOT NULL
        END AS fits
    FROM per_column
)
SELECT
    sheet_id,
    column_name,
    count(*) FILTER (fits) AS n_ok,
    count(*) FILTER (is_empty) AS n_empty,
    count(*) FILTER (NOT fits AND NOT is_empty) AS n_rejected
FROM checked
WHERE fits IS NOT NULL
GROUP BY ALL
