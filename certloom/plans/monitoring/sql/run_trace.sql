WITH traces AS (
    SELECT execution_id, count(*) AS log_lines, min(ts) AS started_at,
           last(volume ORDER BY ts, log_id) FILTER (volume IS NOT NULL) AS records_processed,
           last(sent ORDER BY ts, log_id) FILTER (sent IS NOT NULL) AS events_sent,
           last(total ORDER BY ts, log_id) FILTER (sent IS NOT NULL) AS events_total,
           (list(message ORDER BY ts, log_id) FILTER (is_error))[1] AS first_error
    FROM ${distinct_log_lines}
    WHERE execution_id IS NOT NULL
    GROUP BY 1
)
SELECT execution_id, function_name, status, duration_ms, log_lines, started_at, records_processed, events_sent,
       first_error, coalesce(status = 'success' AND events_sent < events_total, false) AS silent_loss
FROM traces
LEFT JOIN ${distinct_executions} USING (execution_id)
