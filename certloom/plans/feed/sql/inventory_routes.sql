-- Each inventory's route at the collector: its own settings, else the defaults.
SELECT inventory_id,
       coalesce(nullif(event_index, ''), 'product_compliance') AS "index",
       coalesce(nullif(event_source, ''), 'sheet_integration') AS source,
       coalesce(nullif(event_sourcetype, ''), 'compliance_data') AS sourcetype
FROM (SELECT DISTINCT inventory_id FROM inventory_records)
LEFT JOIN feed_settings USING (inventory_id)
