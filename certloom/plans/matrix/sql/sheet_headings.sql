WITH cells AS (
    SELECT sheet_id, (generate_subscripts(cells, 1) - 1)::INTEGER AS col_idx, unnest(cells) AS raw_heading
    FROM sheet_rows
    WHERE row_idx = 3
), counted AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_id, raw_heading ORDER BY col_idx) - 1 AS repeats
    FROM cells
), named AS (
    SELECT sheet_id, col_idx, raw_heading,
           CASE WHEN coalesce(raw_heading, '') = '' THEN 'Unnamed: ' || col_idx
                WHEN repeats > 0 THEN raw_heading || '.' || repeats
                ELSE raw_heading END AS heading
    FROM counted
), stripped AS (
    SELECT *, trim(heading, ${white_space}) AS stripped_heading, col_idx >= 5 AS is_certification
    FROM named
)
SELECT s.*, s.is_certification AND m.certification IS NOT NULL AS is_mapped
FROM stripped s
LEFT JOIN cert_mappings m ON m.certification = s.stripped_heading
