WITH names AS (
    SELECT certification, trim(certification, ${white_space}) AS stripped, count(*) AS records,
           contains(certification, 'CivGate') AS fits_rule
    FROM inventory_records
    WHERE certification <> ''
    GROUP BY certification
)
SELECT n.certification,
       CASE WHEN m.certification IS NOT NULL THEN 'mapping'
            WHEN fits_rule THEN 'rule'
            ELSE 'default' END AS resolved_by,
       coalesce(m.region, if(fits_rule, 'Westland', 'Global')) AS region,
       coalesce(m.category, if(fits_rule, 'Public Sector', '')) AS category,
       coalesce(m.subcategory, if(fits_rule, 'National Agencies', '')) AS subcategory,
       records
FROM names n
LEFT JOIN cert_mappings m ON m.certification = n.stripped
