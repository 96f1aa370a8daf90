WITH quarters AS ${valid_quarters},
records AS (
    SELECT certification, compliance_status, if(compliance_status = 'On Roadmap', quarter_no, NULL) AS planned
    FROM ${newest_records}
    SEMI JOIN cert_mappings USING (certification)
    LEFT JOIN quarters USING (roadmap_quarter)
), outlook AS (
    SELECT certification, roadmap_quarter, quarter_no
    FROM cert_mappings, quarters
    WHERE quarter_no BETWEEN (SELECT min(planned) FROM records) AND (SELECT max(planned) FROM records)
)
SELECT certification, roadmap_quarter,
       count(*) FILTER (planned = quarter_no) AS due,
       count(*) FILTER (compliance_status = 'Compliant' OR planned <= quarter_no) AS covered,
       count(*) FILTER (compliance_status IN ('Compliant', 'On Roadmap', 'Not Compliant')) AS applicable,
       100 * covered / nullif(applicable, 0) AS coverage_pct
FROM outlook
LEFT JOIN records USING (certification)
GROUP BY 1, 2
