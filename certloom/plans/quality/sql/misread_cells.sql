WITH cells AS (
    SELECT sheet_id, row_idx, (generate_subscripts(cells, 1) - 1)::INTEGER AS col_idx, unnest(cells) AS cell_text
    FROM sheet_rows
    WHERE row_idx > 3
), loosened AS (
    SELECT cell_text, translate(regexp_replace(cell_text, '[\p{Z}\x09-\x0D\x1C-\x1F\x85\x{200B}]', '', 'g'),
                                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS loose
    FROM ${cell_classification}
    WHERE compliance_status = 'Not Compliant'
), reread AS (
    SELECT cell_text, regexp_extract(loose, 'Q[1-4]FY[0-9][0-9]') AS likely_quarter,
           CASE WHEN loose IN ('YES', 'COMPLIANT', '✓', '✔') THEN 'Compliant'
                WHEN loose IN ('', 'N/A', 'NOTAPPLICABLE') THEN 'Not Applicable'
                WHEN likely_quarter <> '' THEN 'On Roadmap' END AS likely_status
    FROM loosened
)
SELECT sheet_id, row_idx, col_idx, cell_text, likely_status, likely_quarter
FROM cells
JOIN reread USING (cell_text)
WHERE col_idx >= 5 AND likely_status IS NOT NULL
