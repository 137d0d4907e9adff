-- The verdict on each monthly sheet's header, and the sheet's number of rows.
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
judged AS (
    SELECT
        *,
        [name FOR name IN headings IF name IS NULL OR NOT list_contains(official, name)] AS unknown_names,
        [name FOR name IN official IF list_position(header, name) IS NULL] AS missing_names,
        CASE
            WHEN len(unknown_names) > 0 THEN 'unknown_column'
            WHEN len(missing_names) > 0 THEN 'missing_column'
            WHEN NOT passes THEN 'wrong_order'
            ELSE 'ok'
        END AS status
    FROM monthly
)
SELECT
    sheet_id,
    status,
    (len(header) - len(headings))::INTEGER AS n_unnamed,
    unknown_names,
    missing_names,
    (SELECT count(*) FROM sheet_rows WHERE sheet_rows.sheet_id = judged.sheet_id) AS n_rows
FROM judged
