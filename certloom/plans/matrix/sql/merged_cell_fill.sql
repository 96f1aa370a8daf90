SELECT sheet_id, row_idx,
       coalesce(last_value(product IGNORE NULLS) OVER downwards, '') AS product,
       coalesce(if(has_feature_heading, last_value(feature IGNORE NULLS) OVER downwards, nullif(cells[3], '')),
                'N/A') AS feature,
       coalesce(last_value(product_area IGNORE NULLS) OVER downwards, '') AS product_area,
       coalesce(last_value(infrastructure IGNORE NULLS) OVER downwards, '') AS infrastructure
FROM ${own_line_cells}
WINDOW downwards AS (PARTITION BY sheet_id ORDER BY row_idx)
