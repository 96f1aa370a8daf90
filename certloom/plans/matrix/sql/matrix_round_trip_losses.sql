-- A record survives only with one of the four statuses, and a quarter exactly if it is On Roadmap.
WITH classed AS (
    SELECT inventory_id, snapshot_ts, nullif(product, '') AS named_product,
           CASE WHEN coalesce(product, '') = '' THEN 'no_product'
                WHEN certification IS NULL OR certification NOT IN (SELECT certification FROM cert_mappings)
                    THEN 'unmapped'
                WHEN row_idx > min(row_idx) OVER (PARTITION BY inventory_id, snapshot_ts, product, certification)
                    THEN 'shadowed'
                WHEN compliance_status = 'On Roadmap' AND regexp_full_match(roadmap_quarter, 'Q[1-4]FY\p{Nd}\p{Nd}')
                    THEN 'unchanged'
                WHEN compliance_status IN ('Compliant', 'Not Compliant', 'Not Applicable')
                     AND coalesce(roadmap_quarter, '') = '' THEN 'unchanged'
                ELSE 'changed' END AS fate
    FROM inventory_records
)
SELECT inventory_id, snapshot_ts, count(*) AS records,
       count(*) FILTER (fate = 'no_product') AS no_product,
       count(*) FILTER (fate = 'unmapped') AS unmapped,
       count(*) FILTER (fate = 'shadowed') AS shadowed,
       count(*) FILTER (fate = 'unchanged') AS unchanged,
       count(*) FILTER (fate = 'changed') AS changed,
       count(DISTINCT named_product) * (SELECT count(*) FROM cert_mappings) - unchanged - changed AS added
FROM classed
GROUP BY 1, 2
