SELECT inventory_id, row_idx, product, feature, infrastructure, certification, roadmap_quarter,
       quarter_no - (4 * 26 + 4) AS quarters_left,
       CASE sign(quarters_left) WHEN -1 THEN 'overdue' WHEN 0 THEN 'due' WHEN 1 THEN 'upcoming'
                                ELSE 'undated' END AS timing
FROM ${newest_records}
LEFT JOIN ${valid_quarters} USING (roadmap_quarter)
WHERE compliance_status = 'On Roadmap'
