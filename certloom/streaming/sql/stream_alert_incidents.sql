WITH counts AS ${execution_counts},
breaches AS (
    SELECT 'processing_failure' AS alert_name, 1 AS needed, function_name, minute_start FROM counts WHERE errors > 0
    UNION ALL
    SELECT 'high_error_rate', 5, function_name, minute_start FROM counts WHERE errors > 300
    UNION ALL
    SELECT 'long_processing_time', 5, function_name, minute_start FROM ${slow_run_alert} WHERE breaching
), streaks AS (
    SELECT *, minute_start - to_minutes(
                  row_number() OVER (PARTITION BY alert_name, function_name ORDER BY minute_start)) AS streak
    FROM breaches
)
SELECT alert_name, function_name, min(minute_start) AS started_at, started_at + to_minutes(needed) AS fired_at,
       max(minute_start) + INTERVAL 1 MINUTE AS ended_at
FROM streaks
GROUP BY alert_name, needed, function_name, streak
HAVING count(*) >= needed
