WITH items AS (
    SELECT * FROM ${matrix_to_records}
    QUALIFY row_number() OVER (PARTITION BY sheet_id, product, feature, infrastructure, certification
                               ORDER BY row_idx, col_idx) = 1
), pairs AS (
    SELECT workbook_id, sheet_id,
           lag(sheet_id) OVER (PARTITION BY workbook_id ORDER BY fetched_at, sheet_id) AS previous_sheet_id
    FROM sheet_fetches
    SEMI JOIN items USING (sheet_id)
    QUALIFY previous_sheet_id IS NOT NULL
), earlier AS (
    SELECT p.*, i.* EXCLUDE (sheet_id) FROM pairs p JOIN items i ON i.sheet_id = p.previous_sheet_id
), later AS (
    SELECT p.*, i.* EXCLUDE (sheet_id) FROM pairs p JOIN items i ON i.sheet_id = p.sheet_id
)
SELECT workbook_id, sheet_id, product, feature, infrastructure, certification,
       CASE WHEN e.row_idx IS NULL THEN 'added' WHEN l.row_idx IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.compliance_status AS old_status, e.roadmap_quarter AS old_quarter,
       l.compliance_status AS new_status, l.roadmap_quarter AS new_quarter
FROM earlier e
FULL JOIN later l USING (workbook_id, sheet_id, product, feature, infrastructure, certification)
WHERE e.compliance_status IS DISTINCT FROM l.compliance_status OR e.roadmap_quarter <> l.roadmap_quarter
