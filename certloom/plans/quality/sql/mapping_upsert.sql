WITH seen AS (
    SELECT heading AS certification, count(DISTINCT sheet_id) AS sheets,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM ${typed_headings}
    JOIN sheet_fetches USING (sheet_id)
    WHERE col_idx >= 5
    GROUP BY 1
)
SELECT certification, coalesce(region, 'Global') AS region, coalesce(category, '') AS category,
       coalesce(subcategory, '') AS subcategory, sort_order IS NULL AS needs_review,
       coalesce(sheets, 0) AS sheets, first_seen, last_seen
FROM cert_mappings
FULL JOIN seen USING (certification)
