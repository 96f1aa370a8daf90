WITH successes AS (
    SELECT f.sheet_id,
           strftime(f.fetched_at, 'Product_Compliance_Infra_Data_%Y%m%d_%H%M%S.csv') AS snapshot_name,
           count(r.row_idx) AS total_records,
           count(*) FILTER (r.compliance_status = 'On Roadmap') AS roadmap_items,
           count(DISTINCT trim(r.certification, ${white_space})) AS unique_certifications,
           count(DISTINCT r.product) AS unique_products,
           ceil(count(r.row_idx) / 100)::BIGINT AS envelopes
    FROM sheet_fetches f
    LEFT JOIN ${matrix_to_records} r USING (sheet_id)
    WHERE f.sheet_id IN (SELECT sheet_id FROM sheet_rows WHERE row_idx = 3)
    GROUP BY f.sheet_id, f.fetched_at
)
SELECT f.sheet_id, f.workbook_id, f.fetched_at, if(s.sheet_id IS NULL, 'error', 'success') AS status,
       s.* EXCLUDE (sheet_id)
FROM sheet_fetches f
LEFT JOIN successes s ON s.sheet_id = f.sheet_id
