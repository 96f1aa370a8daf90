WITH fits AS (
    SELECT function_name, count(*) AS samples, count(*) >= 3 AND count(DISTINCT records_processed) > 1 AS can_fit,
           regr_slope(duration_ms, records_processed) AS slope,
           regr_intercept(duration_ms, records_processed) AS intercept
    FROM ${run_trace}
    WHERE status = 'success' AND isfinite(duration_ms) AND records_processed IS NOT NULL
    GROUP BY 1
)
SELECT function_name, samples, if(can_fit, slope, NULL) AS ms_per_record, if(can_fit, intercept, NULL) AS base_ms,
       if(ms_per_record > 0.000001, (540000 - base_ms) / ms_per_record, NULL) AS records_at_limit
FROM fits
