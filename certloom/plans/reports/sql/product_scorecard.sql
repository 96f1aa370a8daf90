WITH scores AS (
    SELECT inventory_id, product,
           count(*) FILTER (compliance_status = 'Compliant') AS compliant,
           count(*) FILTER (compliance_status = 'On Roadmap') AS on_roadmap,
           count(*) FILTER (compliance_status = 'Not Compliant') AS not_compliant,
           count(*) FILTER (compliance_status = 'Not Applicable') AS not_applicable,
           count(*) - compliant - on_roadmap - not_compliant - not_applicable AS unreadable,
           100 * compliant / nullif(compliant + on_roadmap + not_compliant, 0) AS compliance_pct
    FROM ${newest_records}
    WHERE product <> ''
    GROUP BY 1, 2
)
SELECT *, if(compliance_pct IS NULL, NULL,
             rank() OVER (PARTITION BY inventory_id ORDER BY compliance_pct DESC NULLS LAST))::INTEGER AS place
FROM scores
