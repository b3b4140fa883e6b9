-- Curtailed slots per metering point (some row flags 1).
SELECT regexp_extract(file_name, '^redispatch_flag_(.+)_([0-9]{8}_[0-9]{4})\.csv$', 1) AS metering_point_id,
       CAST(replace(replace(delivery_start, 'T', ' '), 'Z', '') AS TIMESTAMP) AS delivery_start,
       max(CAST(replace(replace(delivery_end, 'T', ' '), 'Z', '') AS TIMESTAMP)) AS delivery_end
FROM redispatch_flags WHERE is_redispatched = 1 GROUP BY 1, 2
