WITH dates AS (
    SELECT unnest(generate_series(min(snapshot_ts)::DATE, max(snapshot_ts)::DATE, INTERVAL 1 DAY))::DATE AS report_date
    FROM inventory_records
), standing AS (
    SELECT report_date, inventory_id, max(snapshot_ts) AS snapshot_ts
    FROM dates
    JOIN (SELECT DISTINCT inventory_id, snapshot_ts FROM inventory_records) ON snapshot_ts::DATE <= report_date
    GROUP BY 1, 2
)
SELECT report_date, count(DISTINCT inventory_id) AS inventories, count(*) AS records,
       count(*) FILTER (compliance_status = 'Compliant') AS compliant,
       count(*) FILTER (compliance_status = 'On Roadmap') AS on_roadmap,
       count(*) FILTER (compliance_status = 'Not Compliant') AS not_compliant,
       100 * compliant / nullif(compliant + on_roadmap + not_compliant, 0) AS compliance_pct
FROM standing
JOIN inventory_records USING (inventory_id, snapshot_ts)
GROUP BY 1
