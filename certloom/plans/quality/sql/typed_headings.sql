-- The stripped header cells that are not empty.
SELECT sheet_id, col_idx, trim(raw_heading, ${white_space}) AS heading
FROM ${sheet_headings}
WHERE trim(raw_heading, ${white_space}) <> ''
