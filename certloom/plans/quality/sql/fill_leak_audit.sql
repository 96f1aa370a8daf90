WITH lines AS (
    SELECT *, f.product AS filled_product, lag(f.product) OVER (PARTITION BY sheet_id ORDER BY row_idx) AS product_above
    FROM ${own_line_cells}
    JOIN (SELECT sheet_id, row_idx, product FROM ${merged_cell_fill}) f USING (sheet_id, row_idx)
), cells AS (
    SELECT sheet_id, row_idx, filled_product AS product, product_above,
           unnest(['feature', 'product_area', 'infrastructure']) AS field,
           unnest([feature, product_area, infrastructure]) AS own_value
    FROM lines
), traced AS (
    SELECT *, max(row_idx) FILTER (product IS DISTINCT FROM product_above) OVER downwards AS run_start,
           max(row_idx) FILTER (own_value IS NOT NULL) OVER downwards AS source_row_idx
    FROM cells
    WINDOW downwards AS (PARTITION BY sheet_id, field ORDER BY row_idx)
)
SELECT t.sheet_id, t.row_idx, t.field, t.product, s.own_value AS inherited_value, t.source_row_idx,
       s.product AS source_product
FROM traced t
JOIN cells s ON s.sheet_id = t.sheet_id AND s.field = t.field AND s.row_idx = t.source_row_idx
WHERE t.product <> '' AND t.source_row_idx < t.run_start
