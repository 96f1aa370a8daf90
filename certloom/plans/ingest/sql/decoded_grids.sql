-- Each response's header and data rows, and why it is unusable if it is.
WITH parsed AS (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM grid_responses
), shaped AS (
    SELECT *, from_json(document -> 'values', '[["VARCHAR"]]') AS grid,
           list_distinct(json_type(document, '$.values[*]')) AS row_types
    FROM parsed
)
SELECT response_id, fetched_at, grid[1] AS header, grid[2:] AS data_rows,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN row_types IS DISTINCT FROM ['ARRAY'] THEN 'no_data'
            WHEN list_max([len(cells) FOR cells IN grid]) > len(grid[1]) THEN 'ragged' END AS error_kind
FROM shaped
