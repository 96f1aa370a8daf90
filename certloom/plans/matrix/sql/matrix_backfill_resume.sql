SELECT fetched_at::DATE AS fetch_date, compliance_status, count(*) AS records,
       count(DISTINCT sheet_id) AS sheets, count(DISTINCT workbook_id) AS workbooks
FROM ${matrix_to_records}
JOIN sheet_fetches USING (sheet_id)
GROUP BY 1, 2
