-- The records of each inventory's newest snapshot.
SELECT * FROM inventory_records
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY inventory_id)
