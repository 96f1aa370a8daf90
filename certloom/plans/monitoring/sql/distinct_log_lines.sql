-- Each log line once, with its minute and the figures that its message reports.
SELECT DISTINCT *, date_trunc('minute', ts) AS minute_start,
       regexp_full_match(log_level, '[eE][rR][rR][oO][rR]') AS is_error,
       nullif(regexp_extract(message, '^✅ Generated ([0-9]{1,12}) compliance records$', 1), '')::BIGINT AS volume,
       nullif(regexp_extract(message, '^✅ Sent ([0-9]{1,12})/[0-9]{1,12} events to collector$', 1), '')::BIGINT
           AS sent,
       nullif(regexp_extract(message, '^✅ Sent [0-9]{1,12}/([0-9]{1,12}) events to collector$', 1), '')::BIGINT
           AS total
FROM run_logs
