WITH runs AS (
    SELECT *, snapshot_no - row_number() OVER (
                  PARTITION BY inventory_id, product, feature, infrastructure, certification,
                               compliance_status, roadmap_quarter
                  ORDER BY snapshot_ts) AS run
    FROM ${item_states}
)
SELECT inventory_id, product, feature, infrastructure, certification,
       (row_number() OVER (PARTITION BY inventory_id, product, feature, infrastructure, certification
                           ORDER BY min(snapshot_ts)))::INTEGER AS version,
       compliance_status, roadmap_quarter, min(snapshot_ts) AS valid_from,
       if(count(next_ts) = count(*), max(next_ts), NULL) AS valid_to, count(*) AS snapshots
FROM runs
GROUP BY inventory_id, product, feature, infrastructure, certification, compliance_status, roadmap_quarter, run
