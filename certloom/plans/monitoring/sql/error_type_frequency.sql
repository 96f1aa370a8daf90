WITH typed AS (
    SELECT *, trim(regexp_replace(split_part(split_part(message, ':', 1), chr(10), 1), '^❌', ''),
                   ${white_space}) AS opening
    FROM ${distinct_log_lines}
    WHERE is_error
)
SELECT ts::DATE AS log_date, coalesce(nullif(opening, ''), '(none)') AS error_type, count(*) AS lines,
       count(DISTINCT execution_id) AS executions, count(DISTINCT function_name) AS functions,
       list(message ORDER BY ts, log_id)[1] AS example,
       error_type IN ('Sign-in failed', 'Secret lookup failed') AS is_credential
FROM typed
GROUP BY log_date, error_type
