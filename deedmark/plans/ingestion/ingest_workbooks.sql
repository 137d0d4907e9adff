-- The typed rows of every workbook whose twelve monthly sheets all have the official header.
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
)
SELECT
    sheet_row_id,
    workbook_id,
    wholes[list_position(header, 'cadastre_no')] AS cadastre_no,
    cells[list_position(header, 'street')] AS street,
    wholes[list_position(header, 'street_no')] AS street_no,
    cells[list_position(header, 'complement')] AS complement,
    cells[list_position(header, 'district')] AS district,
    cells[list_position(header, 'landmark')] AS landmark,
    wholes[list_position(header, 'cep')] AS cep,
    cells[list_position(header, 'nature')] AS nature,
    numbers[list_position(header, 'declared_value')] AS declared_value,
    dates[list_position(header, 'deal_date')] AS deal_date,
    numbers[list_position(header, 'ref_value')] AS ref_value,
    numbers[list_position(header, 'share_pct')] AS share_pct,
    numbers[list_position(header, 'ref_value_share')] AS ref_value_share,
    numbers[list_position(header, 'tax_base')] AS tax_base,
    cells[list_position(header, 'financing_type')] AS financing_type,
    numbers[list_position(header, 'financed_value')] AS financed_value,
    cells[list_position(header, 'registry_office')] AS registry_office,
    wholes[list_position(header, 'registry_no')] AS registry_no,
    cells[list_position(header, 'cadastre_status')] AS cadastre_status,
    numbers[list_position(header, 'land_area')] AS land_area,
    numbers[list_position(header, 'frontage')] AS frontage,
    numbers[list_position(header, 'ideal_fraction')] AS ideal_fraction,
    numbers[list_position(header, 'built_area')] AS built_area,
    wholes[list_position(header, 'use_code')] AS use_code,
    cells[list_position(header, 'use_desc')] AS use_desc,
    wholes[list_position(header, 'pattern_code')] AS pattern_code,
    cells[list_position(header, 'pattern_desc')] AS pattern_desc,
    wholes[list_position(header, 'built_year')] AS built_year,
    sheet_name AS source_sheet,
    source_month
FROM parsed
