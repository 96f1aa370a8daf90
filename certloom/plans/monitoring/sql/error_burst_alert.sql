SELECT execution_id, function_name, ts,
       count(*) OVER (PARTITION BY function_name ORDER BY epoch_us(ts) RANGE 299999999 PRECEDING) AS recent_errors
FROM ${distinct_executions}
WHERE status = 'error'
QUALIFY recent_errors > 5
