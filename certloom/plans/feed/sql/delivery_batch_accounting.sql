SELECT inventory_id, snapshot_ts, batch_no, count(*) AS events,
       count(*) FILTER (acceptances > 0) AS sent,
       count(*) FILTER (acceptances = 0 AND tries > 0) AS failed,
       count(*) FILTER (tries = 0) AS untried
FROM (
    SELECT *, (row_number() OVER (PARTITION BY inventory_id, snapshot_ts ORDER BY row_idx) + 99) // 100 AS batch_no
    FROM ${record_outcomes}
    WHERE is_known AND feed_begun
)
GROUP BY 1, 2, 3
