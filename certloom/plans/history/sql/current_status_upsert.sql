SELECT inventory_id, product, feature, infrastructure, certification, compliance_status, roadmap_quarter, notes,
       min(snapshot_ts) OVER item AS first_seen, snapshot_ts AS last_seen, next_ts IS NULL AS active
FROM ${item_states}
WINDOW item AS (PARTITION BY inventory_id, product, feature, infrastructure, certification)
QUALIFY snapshot_ts = max(snapshot_ts) OVER item
