-- Final reading per metering point and slot from the latest file date.
WITH rows AS (
    SELECT regexp_extract(file_name, '^final_production_(.+)_([0-9]{8})\.csv$', 1) AS metering_point_id,
           strptime(regexp_extract(file_name, '^final_production_(.+)_([0-9]{8})\.csv$', 2), '%Y%m%d')::DATE AS file_date,
           CAST(replace(delivery_start, ' UTC', '') AS TIMESTAMP) AS delivery_start, value_kw
    FROM meter_readings WHERE value_kw IS NOT NULL
)
SELECT metering_point_id, delivery_start, arg_max(file_date, (file_date, value_kw)) AS file_date,
       arg_max(value_kw, (file_date, value_kw)) AS final_kw
FROM rows GROUP BY metering_point_id, delivery_start
