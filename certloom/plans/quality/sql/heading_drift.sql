WITH pairs AS (
    SELECT workbook_id, sheet_id,
           lag(sheet_id) OVER (PARTITION BY workbook_id ORDER BY fetched_at, sheet_id) AS previous_sheet_id
    FROM sheet_fetches
    WHERE sheet_id IN (SELECT sheet_id FROM sheet_rows WHERE row_idx = 3)
    QUALIFY previous_sheet_id IS NOT NULL
), headings AS (
    SELECT sheet_id, heading, min(col_idx) AS col_idx FROM ${typed_headings} GROUP BY 1, 2
)
SELECT p.*, h.heading, 'added' AS change, h.col_idx
FROM pairs p
JOIN headings h ON h.sheet_id = p.sheet_id
ANTI JOIN headings other ON other.sheet_id = p.previous_sheet_id AND other.heading = h.heading
UNION ALL
SELECT p.*, h.heading, 'removed', h.col_idx
FROM pairs p
JOIN headings h ON h.sheet_id = p.previous_sheet_id
ANTI JOIN headings other ON other.sheet_id = p.sheet_id AND other.heading = h.heading
