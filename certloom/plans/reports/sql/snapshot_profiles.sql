-- Each snapshot's totals, distinct counts and distributions.
WITH statuses AS (
    SELECT inventory_id, snapshot_ts, list({label: label, records: n} ORDER BY n DESC, label) AS entries
    FROM (SELECT inventory_id, snapshot_ts, compliance_status AS label, count(*) AS n
          FROM inventory_records WHERE compliance_status IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), regions AS (
    SELECT inventory_id, snapshot_ts, list({label: label, records: n} ORDER BY n DESC, label) AS entries
    FROM (SELECT inventory_id, snapshot_ts, region AS label, count(*) AS n
          FROM inventory_records WHERE region IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), totals AS (
    SELECT inventory_id, snapshot_ts, count(*) AS total_records,
           count(*) FILTER (compliance_status = 'On Roadmap') AS roadmap_items,
           count(DISTINCT product) AS unique_products,
           count(DISTINCT certification) AS unique_certifications,
           count(DISTINCT infrastructure) AS unique_infrastructures
    FROM inventory_records
    GROUP BY ALL
)
SELECT totals.*, coalesce(statuses.entries, []) AS status_distribution,
       coalesce(regions.entries, []) AS region_distribution
FROM totals
LEFT JOIN statuses USING (inventory_id, snapshot_ts)
LEFT JOIN regions USING (inventory_id, snapshot_ts)
