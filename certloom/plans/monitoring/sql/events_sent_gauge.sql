SELECT function_name, minute_start, count(*) AS readings, count(*) FILTER (sent < total) AS short_readings,
       last(sent ORDER BY ts, log_id) AS events_sent, last(total ORDER BY ts, log_id) AS events_total,
       events_total - events_sent AS events_failed
FROM ${distinct_log_lines}
WHERE sent IS NOT NULL
GROUP BY 1, 2
