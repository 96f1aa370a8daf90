WITH items AS ${newest_items},
asked AS (
    SELECT * FROM (SELECT DISTINCT inventory_id, product, feature, infrastructure FROM items), cert_mappings
)
SELECT inventory_id, product, feature, infrastructure, region, category, subcategory,
       count(*)::INTEGER AS required,
       (count(*) FILTER (compliance_status = 'Compliant'))::INTEGER AS held,
       (count(*) FILTER (compliance_status = 'Not Applicable'))::INTEGER AS exempt,
       coalesce(list(certification ORDER BY sort_order)
                    FILTER (coalesce(compliance_status, '') NOT IN ('Compliant', 'Not Applicable')), []) AS missing,
       held > 0 AND held + exempt = required AS ready
FROM asked
LEFT JOIN items USING (inventory_id, product, feature, infrastructure, certification)
GROUP BY inventory_id, product, feature, infrastructure, region, category, subcategory
