SELECT object_id, bucket_name, object_name, age_days, age_days >= 30 AS expired, strlen(content) AS size_bytes,
       min(age_days) OVER (PARTITION BY bucket_name) >= 30 AS bucket_emptied
FROM (
    SELECT *, floor((epoch_us(TIMESTAMP '2026-07-01') - epoch_us(created_at)) / 86400e6)::INTEGER AS age_days
    FROM bucket_objects
)
