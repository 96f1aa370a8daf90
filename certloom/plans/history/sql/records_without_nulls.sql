-- All records, with '' for null.
SELECT inventory_id, snapshot_ts, row_idx,
       coalesce(product, '') AS product,
       coalesce(feature, '') AS feature,
       coalesce(product_area, '') AS product_area,
       coalesce(infrastructure, '') AS infrastructure,
       coalesce(region, '') AS region,
       coalesce(category, '') AS category,
       coalesce(subcategory, '') AS subcategory,
       coalesce(certification, '') AS certification,
       coalesce(compliance_status, '') AS compliance_status,
       coalesce(roadmap_quarter, '') AS roadmap_quarter,
       coalesce(notes, '') AS notes
FROM inventory_records
