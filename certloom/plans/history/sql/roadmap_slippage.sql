WITH states AS ${item_states},
promises AS (
    SELECT *, lag(quarter_no) OVER (PARTITION BY inventory_id, product, feature, infrastructure, certification
                                    ORDER BY snapshot_ts) AS quarter_before
    FROM states
    JOIN ${valid_quarters} USING (roadmap_quarter)
    WHERE compliance_status = 'On Roadmap'
), courses AS (
    SELECT inventory_id, product, feature, infrastructure, certification, min(snapshot_ts) AS promised_at,
           arg_min(roadmap_quarter, snapshot_ts) AS first_quarter,
           arg_max(roadmap_quarter, snapshot_ts) AS last_quarter,
           count(*) FILTER (quarter_no > quarter_before) AS slips,
           arg_max(quarter_no, snapshot_ts) - arg_min(quarter_no, snapshot_ts) AS net_quarters
    FROM promises
    GROUP BY 1, 2, 3, 4, 5
)
SELECT c.*, min(s.snapshot_ts) FILTER (s.compliance_status = 'Compliant' AND s.snapshot_ts > promised_at) AS achieved_at
FROM courses c
JOIN states s USING (inventory_id, product, feature, infrastructure, certification)
GROUP BY ALL
