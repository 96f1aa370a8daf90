WITH unmapped AS (
    SELECT DISTINCT sheet_id, heading AS certification
    FROM ${sheet_headings}
    WHERE is_certification AND NOT is_mapped
      AND sheet_id IN (SELECT sheet_id FROM ${merged_cell_fill} WHERE product <> '')
), joined AS (
    SELECT sheet_id, string_agg(certification, ', ' ORDER BY certification) AS all_unknown FROM unmapped GROUP BY 1
)
SELECT sheet_id, certification, 'Global' AS region, '' AS category, '' AS subcategory,
       'Please update with correct region/category' AS note, all_unknown
FROM unmapped
JOIN joined USING (sheet_id)
