WITH checked AS (
    SELECT inventory_id, snapshot_ts, row_idx, [
        CASE WHEN coalesce(product, '') = '' THEN 'missing_product' END,
        CASE WHEN coalesce(certification, '') = '' THEN 'missing_certification'
             WHEN sort_order IS NULL THEN 'unknown_certification' END,
        CASE WHEN coalesce(compliance_status, '') NOT IN ('Compliant', 'On Roadmap', 'Not Compliant', 'Not Applicable')
             THEN 'bad_status' END,
        CASE WHEN compliance_status = 'On Roadmap' AND quarter_no IS NULL THEN 'bad_quarter' END,
        CASE WHEN compliance_status IS DISTINCT FROM 'On Roadmap' AND roadmap_quarter <> '' THEN 'stray_quarter' END
    ] AS findings
    FROM inventory_records
    LEFT JOIN cert_mappings USING (certification)
    LEFT JOIN ${valid_quarters} USING (roadmap_quarter)
)
SELECT inventory_id, snapshot_ts, row_idx, [fault FOR fault IN findings IF fault IS NOT NULL] AS faults
FROM checked
WHERE list_count(findings) > 0
