WITH fed AS (
    SELECT inventory_id, snapshot_ts, row_idx,
           coalesce(product, '') AS product, coalesce(feature, '') AS feature,
           coalesce(infrastructure, '') AS infrastructure, coalesce(certification, '') AS certification,
           coalesce(compliance_status, '') AS status, coalesce(roadmap_quarter, '') AS quarter,
           max(snapshot_ts) OVER (PARTITION BY inventory_id) AS newest_ts
    FROM inventory_records
    WHERE inventory_id IN (SELECT inventory_id FROM delivery_attempts)
),
shown AS (
    SELECT *
    FROM fed
    SEMI JOIN (FROM delivery_attempts WHERE http_status = 200) USING (inventory_id, snapshot_ts, row_idx)
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, product, feature, infrastructure, certification ORDER BY snapshot_ts DESC, row_idx
    ) = 1
),
present AS (
    SELECT *
    FROM fed
    WHERE snapshot_ts = newest_ts
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id, product, feature, infrastructure, certification ORDER BY row_idx
    ) = 1
)
SELECT inventory_id, product, feature, infrastructure, certification,
       CASE WHEN shown.status IS NULL THEN 'missing' WHEN present.status IS NULL THEN 'withdrawn' ELSE 'outdated' END
           AS problem,
       shown.snapshot_ts AS shown_ts, shown.status AS shown_status, shown.quarter AS shown_quarter,
       newest_ts, present.status AS current_status, present.quarter AS current_quarter
FROM shown
FULL JOIN present USING (inventory_id, product, feature, infrastructure, certification, newest_ts)
WHERE shown.status IS DISTINCT FROM present.status OR shown.quarter IS DISTINCT FROM present.quarter
