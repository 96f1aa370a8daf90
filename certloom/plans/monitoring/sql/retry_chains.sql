WITH RECURSIVE runs AS ${distinct_executions},
linked AS (
    SELECT r.*, p.execution_id AS parent
    FROM runs r
    LEFT JOIN runs p ON p.execution_id = r.retry_of AND p.ts < r.ts
), members AS (
    SELECT execution_id AS root, function_name, execution_id, ts, status, 0 AS depth FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT m.root, m.function_name, l.execution_id, l.ts, l.status, m.depth + 1
    FROM members m
    JOIN linked l ON l.parent = m.execution_id
)
SELECT root AS root_execution_id, function_name, min(ts) AS started_at, count(*) AS executions, max(depth) AS depth,
       max(ts) AS ended_at, min(ts) FILTER (status = 'success') AS succeeded_at
FROM members
GROUP BY 1, 2
HAVING count(*) > 1
