WITH labels AS (
    SELECT inventory_id,
           unnest(['compliance_status', 'region', 'infrastructure', 'certification']) AS field,
           unnest([compliance_status, region, infrastructure, certification]) AS label
    FROM ${newest_records}
)
SELECT field, label, count(*) AS records, count(DISTINCT inventory_id) AS inventories,
       count(*) / sum(count(*)) OVER (PARTITION BY field) AS share,
       (row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, label))::INTEGER AS place
FROM labels
WHERE label IS NOT NULL
GROUP BY field, label
