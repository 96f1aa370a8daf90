SELECT inventory_id, snapshot_ts,
       strftime(snapshot_ts, 'Product_Compliance_Infra_Data_%Y%m%d_%H%M%S.csv') AS snapshot_name,
       count(*) AS events,
       ceil(count(*) / 100)::BIGINT AS envelopes,
       list(struct_pack(product, feature, product_area, infrastructure, region, category, subcategory, certification,
                        compliance_status, roadmap_quarter, notes) ORDER BY row_idx)[:3] AS sample_records,
       list(event ORDER BY row_idx)[:2] AS sample_events,
       any_value(status_distribution) AS status_distribution,
       any_value(region_distribution) AS region_distribution
FROM ${newest_records}
JOIN ${record_event_feed} USING (inventory_id, snapshot_ts, row_idx)
JOIN ${snapshot_profiles} USING (inventory_id, snapshot_ts)
GROUP BY inventory_id, snapshot_ts
