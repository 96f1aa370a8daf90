-- Each data row's own product-line cells, null where blank or without a heading.
SELECT r.sheet_id, r.row_idx, r.cells,
       list_position(h.cells, 'Feature') IS NOT NULL AS has_feature_heading,
       nullif(r.cells[list_position(h.cells, 'Product')], '') AS product,
       nullif(r.cells[list_position(h.cells, 'Feature')], '') AS feature,
       nullif(r.cells[list_position(h.cells, 'Product_Area')], '') AS product_area,
       nullif(r.cells[list_position(h.cells, 'Infrastructure')], '') AS infrastructure
FROM sheet_rows r
JOIN sheet_rows h ON h.sheet_id = r.sheet_id AND h.row_idx = 3
WHERE r.row_idx > 3
