WITH calls AS (
    SELECT 'download' AS api, fetched_at AS called_at,
           if(sheet_id IN (SELECT sheet_id FROM sheet_rows), 200, 0) AS http_status
    FROM sheet_fetches
    UNION ALL
    SELECT 'worksheet', fetched_at, http_status FROM grid_responses
    UNION ALL
    SELECT 'collector', attempted_at, http_status FROM (SELECT DISTINCT * FROM delivery_attempts)
),
timed AS (
    SELECT *, date_trunc('minute', called_at) AS minute_start,
           count(*) OVER (PARTITION BY api, date_trunc('minute', called_at)) AS minute_calls
    FROM calls
)
SELECT api, called_at::DATE AS call_date,
       count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IN (401, 403)) AS denied,
       count(*) FILTER (http_status IS NULL) AS unanswered,
       first(minute_start ORDER BY minute_calls DESC, minute_start) AS peak_minute,
       max(minute_calls) AS peak_calls
FROM timed
GROUP BY 1, 2
