WITH listed AS (
    SELECT inventory_id, product, feature, certification,
           list_sort(coalesce(list(infrastructure) FILTER (compliance_status = 'Compliant'), [])) AS compliant_on,
           list_sort(coalesce(list(infrastructure) FILTER (compliance_status = 'On Roadmap'), [])) AS planned_on,
           list_sort(coalesce(list(infrastructure) FILTER (compliance_status = 'Not Compliant'), [])) AS failing_on
    FROM ${newest_items}
    WHERE infrastructure <> '' AND certification <> ''
    GROUP BY 1, 2, 3, 4
)
SELECT * FROM listed WHERE len(compliant_on) > 0 AND len(planned_on || failing_on) > 0
