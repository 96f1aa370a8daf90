SELECT *, p95_ms > 300000 AS breaching,
       count(*) FILTER (p95_ms > 300000) OVER (
           PARTITION BY function_name ORDER BY minute_start RANGE INTERVAL 4 MINUTES PRECEDING) = 5 AS firing
FROM (
    SELECT function_name, minute_start, count(*) AS timed_runs, quantile_cont(duration_ms, 0.95) AS p95_ms
    FROM ${distinct_executions}
    WHERE isfinite(duration_ms)
    GROUP BY 1, 2
)
