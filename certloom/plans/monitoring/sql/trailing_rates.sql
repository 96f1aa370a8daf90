-- The counts and rates of every five-minute window that holds an execution.
SELECT function_name, minute_start + to_minutes(step) AS window_end, count(*) AS executions,
       count(*) FILTER (status = 'success') AS successes,
       100 * successes / executions AS success_pct,
       CASE WHEN 20 * successes >= 19 * executions THEN 'green'
            WHEN 5 * successes >= 4 * executions THEN 'yellow'
            ELSE 'red' END AS band,
       count(*) FILTER (status = 'error') AS errors,
       errors / 300 AS errors_per_second
FROM ${distinct_executions}, range(1, 6) AS steps(step)
GROUP BY 1, 2
