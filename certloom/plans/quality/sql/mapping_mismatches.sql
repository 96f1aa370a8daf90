SELECT m.certification, coalesce(r.region, '') AS region, coalesce(r.category, '') AS category,
       coalesce(r.subcategory, '') AS subcategory,
       m.region AS expected_region, m.category AS expected_category, m.subcategory AS expected_subcategory,
       count(*) AS records, count(DISTINCT inventory_id) AS inventories, max(snapshot_ts) AS last_seen
FROM (SELECT *, trim(certification, ${white_space}) AS stripped FROM inventory_records) r
JOIN cert_mappings m ON m.certification = r.stripped
WHERE coalesce(r.region, '') <> m.region OR coalesce(r.category, '') <> m.category
   OR coalesce(r.subcategory, '') <> m.subcategory
GROUP BY 1, 2, 3, 4, 5, 6, 7
