SELECT function_name, minute_start, count(*) AS executions,
       count(*) FILTER (status = 'success') AS successes,
       count(*) FILTER (status = 'error') AS errors,
       executions - successes - errors AS others,
       (sum(count(*)) OVER (PARTITION BY function_name ORDER BY minute_start))::BIGINT AS running_total
FROM ${distinct_executions}
GROUP BY 1, 2
