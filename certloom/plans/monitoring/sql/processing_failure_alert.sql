SELECT function_name, min(minute_start) AS opened_at, max(minute_start) + INTERVAL 1 MINUTE AS closed_at,
       sum(m.errors)::BIGINT AS errors, max(m.errors) AS peak_errors
FROM (
    SELECT *, minute_start - to_minutes(row_number() OVER (PARTITION BY function_name ORDER BY minute_start)) AS streak
    FROM ${execution_counts}
    WHERE errors > 0
) m
GROUP BY function_name, streak
