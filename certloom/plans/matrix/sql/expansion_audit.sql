WITH sheets AS (
    SELECT sheet_id FROM sheet_fetches UNION SELECT sheet_id FROM sheet_rows
), stored AS (
    SELECT sheet_id, count(*) FILTER (row_idx > 3) AS n FROM sheet_rows GROUP BY 1
), products AS (
    SELECT sheet_id, count(*) AS n FROM ${merged_cell_fill} WHERE product <> '' GROUP BY 1
)
SELECT sheet_id,
       coalesce(stored.n, 0) AS data_rows,
       coalesce(len(h.cells), 0)::INTEGER AS sheet_columns,
       greatest(sheet_columns - 5, 0) AS certification_columns,
       coalesce(products.n, 0) AS product_rows,
       product_rows * certification_columns AS records,
       CASE WHEN stored.n IS NULL THEN 'no_rows'
            WHEN h.cells IS NULL THEN 'no_header'
            WHEN list_position(h.cells, 'Product') IS NULL THEN 'no_product_heading'
            WHEN certification_columns = 0 THEN 'no_certifications'
            WHEN product_rows = 0 THEN 'no_products'
            ELSE 'ok' END AS verdict
FROM sheets
LEFT JOIN stored USING (sheet_id)
LEFT JOIN products USING (sheet_id)
LEFT JOIN (SELECT * FROM sheet_rows WHERE row_idx = 3) h USING (sheet_id)
