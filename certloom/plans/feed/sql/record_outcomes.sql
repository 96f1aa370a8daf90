-- Every record and every record named by an attempt, with the numbers of attempts and acceptances.
WITH answers AS (
    SELECT inventory_id, snapshot_ts, row_idx, count(DISTINCT attempt_id) AS tries,
           count(DISTINCT attempt_id) FILTER (http_status = 200) AS acceptances
    FROM delivery_attempts
    GROUP BY ALL
)
SELECT inventory_id, snapshot_ts, row_idx, product, certification, compliance_status,
       r.row_idx IS NOT NULL AS is_known, coalesce(tries, 0) AS tries, coalesce(acceptances, 0) AS acceptances,
       count(answers.tries) OVER (PARTITION BY inventory_id, snapshot_ts) > 0 AS feed_begun
FROM inventory_records r
FULL JOIN answers USING (inventory_id, snapshot_ts, row_idx)
