WITH RECURSIVE statuses AS (
    SELECT unnest(['Compliant', 'On Roadmap', 'Not Compliant', 'Not Applicable']) AS compliance_status
), states AS (
    SELECT * FROM ${item_states}
    SEMI JOIN statuses USING (compliance_status)
    SEMI JOIN cert_mappings USING (certification)
), moves AS (
    SELECT certification, a.compliance_status AS origin, b.compliance_status AS reached
    FROM states a
    JOIN states b USING (inventory_id, product, feature, infrastructure, certification)
    WHERE b.snapshot_ts = a.next_ts
), chances AS (
    SELECT certification, origin, target, avg((coalesce(reached, origin) = target)::INTEGER) AS chance
    FROM (SELECT certification, a.compliance_status AS origin, b.compliance_status AS target
          FROM cert_mappings, statuses a, statuses b)
    LEFT JOIN moves USING (certification, origin)
    GROUP BY 1, 2, 3
), mixes AS (
    SELECT certification, 0 AS step, s.compliance_status,
           avg((states.compliance_status = s.compliance_status)::INTEGER) AS share
    FROM states, statuses s
    WHERE next_ts IS NULL
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT m.certification, m.step + 1, c.target, sum(m.share * c.chance)
    FROM mixes m
    JOIN chances c ON c.certification = m.certification AND c.origin = m.compliance_status
    WHERE m.step < 12
    GROUP BY 1, 2, 3
)
SELECT * FROM mixes
