WITH contents AS (
    SELECT inventory_id, snapshot_ts, count(*) AS records,
           list_sort(list(to_json([product, feature, product_area, infrastructure, region, category, subcategory,
                                   certification, compliance_status, roadmap_quarter, notes])::VARCHAR)) AS content
    FROM ${records_without_nulls}
    GROUP BY 1, 2
), compared AS (
    SELECT c.inventory_id, c.snapshot_ts, c.records, previous_ts, p.records AS previous_records,
           coalesce(p.content = c.content, false) AS unchanged
    FROM contents c
    JOIN ${snapshot_calendar} USING (inventory_id, snapshot_ts)
    LEFT JOIN contents p ON p.inventory_id = c.inventory_id AND p.snapshot_ts = previous_ts
)
SELECT *, max(snapshot_ts) FILTER (NOT unchanged) OVER (PARTITION BY inventory_id ORDER BY snapshot_ts) AS content_since
FROM compared
