SELECT inventory_id, snapshot_ts, floor(epoch(snapshot_ts))::BIGINT AS "time", "index", source,
       'compliance_summary' AS sourcetype, total_records, roadmap_items, unique_certifications, unique_products,
       status_distribution, region_distribution
FROM ${snapshot_profiles}
JOIN ${inventory_routes} USING (inventory_id)
