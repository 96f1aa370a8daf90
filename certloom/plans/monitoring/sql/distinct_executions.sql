-- Each execution once, with its minute.
SELECT DISTINCT *, date_trunc('minute', ts) AS minute_start FROM function_runs
