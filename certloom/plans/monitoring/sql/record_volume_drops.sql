SELECT log_id, function_name, ts, volume AS records_processed, median(volume::DOUBLE) OVER earlier AS usual_records
FROM ${distinct_log_lines}
WHERE volume IS NOT NULL
WINDOW earlier AS (PARTITION BY function_name ORDER BY ts, log_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier >= 3 AND volume < usual_records / 2
