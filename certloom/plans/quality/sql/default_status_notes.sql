SELECT inventory_id, row_idx, compliance_status,
       CASE WHEN r.notes <> '' THEN r.notes
            WHEN compliance_status = 'On Roadmap' THEN concat('Target completion: ', roadmap_quarter)
            WHEN compliance_status = 'Not Applicable' THEN 'Not applicable for this product/infrastructure'
            WHEN compliance_status = 'Not Compliant' THEN 'Remediation in progress'
            ELSE '' END AS notes,
       coalesce(r.notes, '') = '' AS defaulted
FROM ${newest_records} r
