WITH last_attempts AS (
    SELECT * FROM delivery_attempts
    QUALIFY row_number() OVER (PARTITION BY inventory_id, snapshot_ts, row_idx
                               ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT inventory_id, snapshot_ts, row_idx, product, certification, compliance_status,
       if(tries = 0, 'untried', 'refused') AS reason, tries AS attempts,
       attempted_at AS last_attempted_at, http_status AS last_http_status
FROM ${record_outcomes}
LEFT JOIN last_attempts USING (inventory_id, snapshot_ts, row_idx)
WHERE is_known AND feed_begun AND acceptances = 0
