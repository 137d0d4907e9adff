-- Whether each workbook has each month, and with how many rows.
WITH dated AS (
    SELECT
        *,
        list_position([
            'JAN-2025', 'FEV-2025', 'MAR-2025', 'ABR-2025', 'MAI-2025', 'JUN-2025',
            'JUL-2025', 'AGO-2025', 'SET-2025', 'OUT-2025', 'NOV-2025', 'DEZ-2025'
        ], sheet_name)::TINYINT AS source_month
    FROM sheets
),
due AS (
    SELECT DISTINCT workbook_id, unnest(range(1, 13))::TINYINT AS source_month FROM sheets
)
SELECT
    workbook_id,
    source_month,
    count(sheet_id) > 0 AS present,
    count(sheet_row_id) AS n_rows,
    bool_and(count(sheet_id) > 0) OVER (PARTITION BY workbook_id) AS complete
FROM due LEFT JOIN dated USING (workbook_id, source_month) LEFT JOIN sheet_rows USING (sheet_id)
GROUP BY workbook_id, source_month
