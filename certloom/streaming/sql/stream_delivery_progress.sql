SELECT inventory_id, snapshot_ts, count(DISTINCT attempt_id) AS attempts,
       count(DISTINCT attempt_id) FILTER (http_status IS NULL) AS unanswered,
       count(DISTINCT row_idx) AS records_tried,
       count(DISTINCT row_idx) FILTER (http_status = 200) AS records_sent,
       records_tried - records_sent AS records_failing,
       max(attempted_at) AS last_attempted_at
FROM delivery_attempts
GROUP BY 1, 2
