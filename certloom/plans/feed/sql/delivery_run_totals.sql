SELECT inventory_id, snapshot_ts,
       count(*) FILTER (is_known) AS records,
       count(*) FILTER (is_known AND acceptances > 0) AS sent,
       count(*) FILTER (is_known AND acceptances = 0 AND tries > 0) AS failed,
       records - sent - failed AS untried,
       count(*) FILTER (is_known AND acceptances > 1) AS sent_twice,
       sum(tries)::BIGINT AS attempts,
       sum(if(is_known, 0, tries))::BIGINT AS stray_attempts,
       records > 0 AND sent = records AS complete,
       printf('Data transmission complete: %d sent, %d failed', sent, failed) AS message
FROM ${record_outcomes}
GROUP BY 1, 2
