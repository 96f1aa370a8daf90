SELECT inventory_id, snapshot_ts, batch_no, "time", "index", source, sourcetype, list(event ORDER BY row_idx) AS event
FROM (
    SELECT *, (row_number() OVER (PARTITION BY inventory_id, snapshot_ts ORDER BY row_idx) + 99) // 100 AS batch_no
    FROM ${record_event_feed}
)
GROUP BY 1, 2, 3, 4, 5, 6, 7
