WITH states AS ${item_states},
later AS (
    SELECT * FROM states WHERE previous_ts IS NOT NULL
), earlier AS (
    SELECT * REPLACE (next_ts AS snapshot_ts, snapshot_ts AS previous_ts) FROM states WHERE next_ts IS NOT NULL
)
SELECT inventory_id, snapshot_ts, previous_ts, product, feature, infrastructure, certification,
       CASE WHEN e.row_idx IS NULL THEN 'added' WHEN l.row_idx IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.compliance_status AS old_status, e.roadmap_quarter AS old_quarter,
       l.compliance_status AS new_status, l.roadmap_quarter AS new_quarter,
       coalesce(e.notes <> l.notes, false) AS notes_changed
FROM earlier e
FULL JOIN later l USING (inventory_id, snapshot_ts, previous_ts, product, feature, infrastructure, certification)
WHERE e.compliance_status IS DISTINCT FROM l.compliance_status OR e.roadmap_quarter <> l.roadmap_quarter
   OR e.notes <> l.notes
