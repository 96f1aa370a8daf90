WITH grids AS (
    SELECT *, [heading FOR heading IN ['Product', 'Feature', 'Product Area', 'Infrastructure', 'Region', 'Category',
                                       'Subcategory', 'Certification', 'Compliance Status', 'Roadmap Quarter',
                                       'Additional Information (Notes)'] IF list_contains(header, heading)] AS present
    FROM ${decoded_grids}
)
SELECT response_id, 'success' AS status, error_kind, len(data_rows) AS rows_retrieved,
       [if(heading LIKE '%(Notes)', 'Notes', replace(heading, ' ', '_')) FOR heading IN present]
           || ['Last_Updated', 'Source'] AS output_columns,
       strftime(fetched_at, 'Product_Compliance_Infra_Data_%Y%m%d_%H%M%S.csv') AS snapshot_name
FROM grids
WHERE error_kind IS NULL
UNION ALL
SELECT response_id, 'error', error_kind, NULL, NULL, NULL FROM grids WHERE error_kind IS NOT NULL
