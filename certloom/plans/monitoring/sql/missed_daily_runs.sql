WITH runs AS ${distinct_executions},
slots AS (
    SELECT function_name,
           (unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) + INTERVAL 6 HOURS)::TIMESTAMPTZ
               AS opens
    FROM runs
    GROUP BY 1
), placed AS (
    SELECT *, ts >= opens AND ts < closes AS in_slot
    FROM (SELECT *, opens + INTERVAL 15 MINUTES AS closes FROM slots)
    JOIN runs USING (function_name)
)
SELECT function_name, opens::DATE AS run_date, count(*) FILTER (in_slot) AS attempts,
       if(attempts = 0, 'missed', 'failed') AS outcome,
       max(ts) FILTER (status = 'success' AND ts < opens) AS last_success_at,
       min(ts) FILTER (status = 'success' AND ts >= closes) AS recovered_at
FROM placed
GROUP BY function_name, opens
HAVING count(*) FILTER (in_slot AND status = 'success') = 0
