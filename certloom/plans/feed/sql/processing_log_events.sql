SELECT log_id, floor(epoch(ts))::BIGINT AS "time", 'product_compliance' AS "index", 'sheet_integration' AS source,
       'processing_log' AS sourcetype,
       {event_type: 'processing_log', level: coalesce(log_level, 'info'), message: message,
        "timestamp": strftime(ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), source_system: 'sheet_integration'} AS event
FROM (SELECT DISTINCT * FROM run_logs)
