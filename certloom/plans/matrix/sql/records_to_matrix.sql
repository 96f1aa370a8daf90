WITH products AS (
    SELECT * FROM inventory_records
    WHERE product <> ''
    QUALIFY row_number() OVER (PARTITION BY inventory_id, snapshot_ts, product ORDER BY row_idx) = 1
), shown AS (
    SELECT inventory_id, snapshot_ts, product, certification,
           CASE compliance_status WHEN 'Compliant' THEN '✓'
                                  WHEN 'On Roadmap' THEN coalesce(roadmap_quarter, '')
                                  WHEN 'Not Applicable' THEN 'Not Applicable'
                                  ELSE 'Not Compliant' END AS cell
    FROM inventory_records
    QUALIFY row_number() OVER (PARTITION BY inventory_id, snapshot_ts, product, certification ORDER BY row_idx) = 1
), slots AS (
    SELECT inventory_id, snapshot_ts, row_idx AS first_row, product, m.certification, m.sort_order,
           ['✓', product, coalesce(feature, ''), coalesce(product_area, ''), coalesce(infrastructure, '')] AS lead
    FROM products, cert_mappings m
)
SELECT inventory_id, snapshot_ts,
       3 + row_number() OVER (PARTITION BY inventory_id, snapshot_ts ORDER BY first_row) AS row_idx,
       lead || list(coalesce(cell, 'Not Applicable') ORDER BY sort_order) AS cells
FROM slots
LEFT JOIN shown USING (inventory_id, snapshot_ts, product, certification)
GROUP BY inventory_id, snapshot_ts, first_row, lead
UNION ALL
SELECT inventory_id, snapshot_ts, 3,
       ['In production?', 'Product', 'Feature', 'Product_Area', 'Infrastructure']
           || (SELECT list(certification ORDER BY sort_order) FROM cert_mappings)
FROM (SELECT DISTINCT inventory_id, snapshot_ts FROM inventory_records)
