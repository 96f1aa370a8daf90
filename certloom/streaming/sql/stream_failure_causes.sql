SELECT l.log_id, execution_id, r.function_name, r.status, r.ts AS failed_at, l.ts AS logged_at, l.message
FROM ${distinct_executions} r
JOIN ${distinct_log_lines} l USING (execution_id)
WHERE r.status IN ('error', 'timeout') AND l.is_error AND l.ts BETWEEN r.ts - INTERVAL 15 MINUTES AND r.ts
