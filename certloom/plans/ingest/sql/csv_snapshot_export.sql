SELECT inventory_id, snapshot_ts,
       row_number() OVER (PARTITION BY inventory_id, snapshot_ts ORDER BY row_idx) AS record_no,
       strftime(snapshot_ts, 'Product_Compliance_Infra_Data_%Y%m%d_%H%M%S.csv') AS snapshot_name,
       array_to_string(
           [if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
            FOR field IN [product, feature, product_area, infrastructure, region, category, subcategory,
                          certification, compliance_status, roadmap_quarter, notes]],
           ',') AS csv_text
FROM inventory_records
