WITH levels AS (
    SELECT coalesce(region, '') AS l1, coalesce(category, '') AS l2, coalesce(subcategory, '') AS l3,
           coalesce(certification, '') AS l4, product, compliance_status
    FROM ${newest_records}
)
SELECT (4 - grouping(l1) - grouping(l2) - grouping(l3) - grouping(l4))::INTEGER AS depth,
       coalesce(l1, '(all)') AS region, coalesce(l2, '(all)') AS category,
       coalesce(l3, '(all)') AS subcategory, coalesce(l4, '(all)') AS certification,
       count(*) AS records,
       count(*) FILTER (compliance_status IN ('Compliant', 'On Roadmap', 'Not Compliant')) AS applicable,
       count(*) FILTER (compliance_status = 'Compliant') AS compliant,
       count(*) FILTER (compliance_status = 'On Roadmap') AS on_roadmap,
       count(DISTINCT nullif(product, '')) AS products,
       100 * compliant / nullif(applicable, 0) AS compliance_pct
FROM levels
GROUP BY ROLLUP (l1, l2, l3, l4)
