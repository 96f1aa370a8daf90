-- The record that stands for each item in each snapshot, with that snapshot's neighbours.
SELECT * EXCLUDE (product_area, region, category, subcategory)
FROM ${records_without_nulls}
JOIN ${snapshot_calendar} USING (inventory_id, snapshot_ts)
QUALIFY row_idx = min(row_idx) OVER (
    PARTITION BY inventory_id, snapshot_ts, product, feature, infrastructure, certification)
