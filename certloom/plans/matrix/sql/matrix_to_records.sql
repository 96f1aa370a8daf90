-- Holds for sheets whose product-line headings stand among the first five columns.
WITH cells AS (
    SELECT f.*, h.col_idx, h.heading, h.stripped_heading, r.cells[h.col_idx + 1] AS cell_text
    FROM ${merged_cell_fill} f
    JOIN sheet_rows r USING (sheet_id, row_idx)
    JOIN ${sheet_headings} h USING (sheet_id)
    WHERE f.product <> '' AND h.is_certification
)
SELECT sheet_id, row_idx, col_idx, product, feature, product_area, infrastructure,
       coalesce(m.region, 'Global') AS region,
       coalesce(m.category, '') AS category,
       coalesce(m.subcategory, '') AS subcategory,
       coalesce(m.certification, heading) AS certification,
       coalesce(c.compliance_status, 'Not Applicable') AS compliance_status,
       coalesce(c.roadmap_quarter, '') AS roadmap_quarter,
       coalesce(c.notes, '') AS notes
FROM cells
LEFT JOIN ${cell_classification} c USING (cell_text)
LEFT JOIN cert_mappings m ON m.certification = stripped_heading
