SELECT inventory_id, snapshot_ts, product, feature, infrastructure, certification, count(*) AS copies,
       min(row_idx) AS kept_row_idx, arg_min(compliance_status, row_idx) AS kept_status,
       list_sort(list(DISTINCT compliance_status)) AS statuses,
       count(DISTINCT (compliance_status, roadmap_quarter)) > 1 AS conflicting
FROM ${records_without_nulls}
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) > 1
