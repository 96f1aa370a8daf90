WITH newest AS ${newest_records},
products AS (
    SELECT inventory_id, list(product ORDER BY first_row)[:5] AS names
    FROM (SELECT inventory_id, product, min(row_idx) AS first_row FROM newest WHERE product IS NOT NULL GROUP BY ALL)
    GROUP BY inventory_id
), certifications AS (
    SELECT inventory_id, list(certification ORDER BY first_row)[:10] AS names
    FROM (SELECT inventory_id, certification, min(row_idx) AS first_row
          FROM newest WHERE certification IS NOT NULL GROUP BY ALL)
    GROUP BY inventory_id
)
SELECT p.*, coalesce(products.names, []) AS sample_products,
       coalesce(certifications.names, []) AS sample_certifications
FROM ${snapshot_profiles} p
SEMI JOIN newest USING (inventory_id, snapshot_ts)
LEFT JOIN products USING (inventory_id)
LEFT JOIN certifications USING (inventory_id)
