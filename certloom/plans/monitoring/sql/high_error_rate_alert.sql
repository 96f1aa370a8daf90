SELECT function_name, minute_start, errors, errors / 60 AS errors_per_second, errors > 300 AS breaching,
       count(*) FILTER (errors > 300) OVER (
           PARTITION BY function_name ORDER BY minute_start RANGE INTERVAL 4 MINUTES PRECEDING) = 5 AS firing
FROM ${execution_counts}
WHERE errors > 0
