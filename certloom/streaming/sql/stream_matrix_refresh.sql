WITH current_sheets AS (
    SELECT workbook_id, last(sheet_id ORDER BY fetched_at, sheet_id) AS sheet_id
    FROM sheet_fetches
    WHERE sheet_id IN (SELECT sheet_id FROM sheet_rows WHERE row_idx = 3)
    GROUP BY 1
)
SELECT * FROM current_sheets JOIN ${matrix_to_records} USING (sheet_id)
