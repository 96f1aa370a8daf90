SELECT fetched_at::DATE AS fetch_date, count(DISTINCT response_id) AS responses,
       count(DISTINCT response_id) FILTER (error_kind IS NOT NULL) AS rejected,
       count(row_idx) AS records, count(*) FILTER (compliance_status = 'On Roadmap') AS roadmap_items
FROM (SELECT response_id, fetched_at, error_kind FROM ${decoded_grids})
LEFT JOIN ${grid_to_standard_records} USING (response_id)
GROUP BY 1
