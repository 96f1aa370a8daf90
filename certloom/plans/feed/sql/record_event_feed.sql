SELECT inventory_id, snapshot_ts, row_idx, floor(epoch(snapshot_ts))::BIGINT AS "time", "index", source, sourcetype,
       struct_pack(product, feature, product_area, infrastructure, region, category, subcategory, certification,
                   compliance_status, roadmap_quarter, additional_information := notes,
                   processing_timestamp := strftime(snapshot_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'),
                   source_system := 'sheet_integration') AS event
FROM inventory_records
JOIN ${inventory_routes} USING (inventory_id)
