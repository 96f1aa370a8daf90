SELECT function_name, minute_start, count(*) AS readings,
       last(volume ORDER BY ts, log_id) AS records_processed, max(ts) AS read_at
FROM ${distinct_log_lines}
WHERE volume IS NOT NULL
GROUP BY 1, 2
