-- The rows of all sheets that are not monthly ones.
WITH dated AS (
    SELECT
        *,
        list_position([
            'JAN-2025', 'FEV-2025', 'MAR-2025', 'ABR-2025', 'MAI-2025', 'JUN-2025',
            'JUL-2025', 'AGO-2025', 'SET-2025', 'OUT-2025', 'NOV-2025', 'DEZ-2025'
        ], sheet_name)::TINYINT AS source_month
    FROM sheets
)
SELECT sheet_row_id, sheet_id, workbook_id, sheet_name, header, cells
FROM sheet_rows JOIN dated USING (sheet_id)
WHERE source_month IS NULL
