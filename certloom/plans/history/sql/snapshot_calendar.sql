-- Each snapshot with its number and its inventory's snapshots before and after it.
SELECT *, lag(snapshot_ts) OVER in_time AS previous_ts, lead(snapshot_ts) OVER in_time AS next_ts,
       row_number() OVER in_time AS snapshot_no
FROM (SELECT DISTINCT inventory_id, snapshot_ts FROM inventory_records)
WINDOW in_time AS (PARTITION BY inventory_id ORDER BY snapshot_ts)
