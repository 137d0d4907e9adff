-- Each sheet's dimensions, and its rows that are shorter or longer than the header.
WITH dated AS (
    SELECT
        *,
        list_position([
            'JAN-2025', 'FEV-2025', 'MAR-2025', 'ABR-2025', 'MAI-2025', 'JUN-2025',
            'JUL-2025', 'AGO-2025', 'SET-2025', 'OUT-2025', 'NOV-2025', 'DEZ-2025'
        ], sheet_name)::TINYINT AS source_month
    FROM sheets
)
SELECT
    sheet_id,
    workbook_id,
    sheet_name,
    header,
    source_month IS NULL AS auxiliary,
    len(header)::INTEGER AS column_count,
    count(sheet_row_id) AS n_rows,
    count(*) FILTER (len(cells) <> len(header)) AS ragged_rows
FROM dated LEFT JOIN sheet_rows USING (sheet_id)
GROUP BY ALL
