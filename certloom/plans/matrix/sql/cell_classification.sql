WITH counted AS (
    SELECT coalesce(cell, '') AS cell_text, count(*) AS occurrences
    FROM (SELECT unnest(cells[6:]) AS cell FROM sheet_rows WHERE row_idx > 3)
    GROUP BY 1
), searched AS (
    SELECT *, trim(cell_text, ${white_space}) AS stripped,
           regexp_extract(cell_text, 'Q[1-4]FY\p{Nd}\p{Nd}') AS roadmap_quarter
    FROM counted
)
SELECT cell_text,
       CASE WHEN cell_text = '' OR stripped = 'Not Applicable' THEN 'Not Applicable'
            WHEN stripped IN ('Compliant', '✓', 'Yes') THEN 'Compliant'
            WHEN roadmap_quarter <> '' THEN 'On Roadmap'
            ELSE 'Not Compliant' END AS compliance_status,
       roadmap_quarter,
       CASE WHEN stripped IN ('Compliant', '✓', 'Yes', 'Not Applicable', 'Not Compliant', 'Non-Compliant') THEN ''
            ELSE trim(replace(stripped, roadmap_quarter, ''), ${white_space}) END AS notes,
       occurrences
FROM searched
