SELECT function_name, metric, count(*) AS readings, last(reading ORDER BY ts, log_id) AS latest_value,
       max(ts) AS read_at
FROM (
    SELECT *, unnest(['records_processed', 'events_sent', 'events_total']) AS metric,
           unnest([volume, sent, total]) AS reading
    FROM ${distinct_log_lines}
)
WHERE reading IS NOT NULL
GROUP BY 1, 2
