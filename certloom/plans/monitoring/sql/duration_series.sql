SELECT function_name, minute_start, count(*) AS timed_runs,
       min(duration_ms) AS min_ms, avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms
FROM ${distinct_executions}
WHERE isfinite(duration_ms)
GROUP BY 1, 2
