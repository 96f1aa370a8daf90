WITH documents AS (
    SELECT object_id, if(json_valid(content), content, NULL)::JSON AS document
    FROM bucket_objects
    WHERE suffix(object_name, '.json')
), accepted AS (
    SELECT object_id, json_extract(document, '$.data[*]') AS data,
           document ->> '$.metadata.source' AS source, document ->> '$.metadata.generated_at' AS generated_at
    FROM documents
    WHERE list_distinct(json_type(document, '$.data[*]')) = ['OBJECT']
), elements AS (
    SELECT object_id, source, generated_at, generate_subscripts(data, 1) - 1 AS row_idx, unnest(data) AS element
    FROM accepted
)
SELECT object_id, row_idx,
       nullif(element ->> 'Product', 'NaN') AS product,
       nullif(element ->> 'Feature', 'NaN') AS feature,
       nullif(element ->> 'Product Area', 'NaN') AS product_area,
       nullif(element ->> 'Infrastructure', 'NaN') AS infrastructure,
       nullif(element ->> 'Region', 'NaN') AS region,
       nullif(element ->> 'Category', 'NaN') AS category,
       nullif(element ->> 'Subcategory', 'NaN') AS subcategory,
       nullif(element ->> 'Certification', 'NaN') AS certification,
       nullif(element ->> 'Compliance Status', 'NaN') AS compliance_status,
       nullif(element ->> 'Roadmap Quarter', 'NaN') AS roadmap_quarter,
       nullif(element ->> 'Additional Information (Notes)', 'NaN') AS notes,
       source, generated_at
FROM elements
