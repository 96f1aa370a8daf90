SELECT function_name, minute_start, count(*) FILTER (on_time) AS executions,
       count(*) FILTER (on_time AND status = 'error') AS errors,
       count(*) FILTER (NOT on_time) AS late_executions,
       avg(duration_ms) FILTER (on_time AND isfinite(duration_ms)) AS avg_ms,
       max(duration_ms) FILTER (on_time AND isfinite(duration_ms)) AS max_ms
FROM (SELECT *, received_at <= ts + INTERVAL 10 MINUTES AS on_time FROM ${distinct_executions})
GROUP BY 1, 2
