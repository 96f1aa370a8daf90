WITH lines AS (
    SELECT response_id, fetched_at, header, generate_subscripts(data_rows, 1) - 1 AS row_idx, unnest(data_rows) AS line
    FROM ${decoded_grids}
    WHERE error_kind IS NULL
), padded AS (
    SELECT *, [coalesce(cell, '') FOR cell IN list_resize(line, len(header))] AS cells FROM lines
)
SELECT response_id, row_idx,
       cells[list_position(header, 'Product')] AS product,
       cells[list_position(header, 'Feature')] AS feature,
       cells[list_position(header, 'Product Area')] AS product_area,
       cells[list_position(header, 'Infrastructure')] AS infrastructure,
       cells[list_position(header, 'Region')] AS region,
       cells[list_position(header, 'Category')] AS category,
       cells[list_position(header, 'Subcategory')] AS subcategory,
       cells[list_position(header, 'Certification')] AS certification,
       cells[list_position(header, 'Compliance Status')] AS compliance_status,
       cells[list_position(header, 'Roadmap Quarter')] AS roadmap_quarter,
       cells[list_position(header, 'Additional Information (Notes)')] AS notes,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS last_updated,
       'workbook' AS source
FROM padded
