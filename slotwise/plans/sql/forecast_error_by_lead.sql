-- Error of every version against final readings, by technology and lead hour.
WITH points AS (
    WITH points AS (
        SELECT key.asset_id AS asset_id, key.type_id AS type_id, fetched_at,
               make_timestamp(CAST(round("values"[1][i] * 1e6) AS BIGINT)) AS delivery_start,
               make_timestamp(CAST(round("values"[2][i] * 1e6) AS BIGINT)) AS delivery_end,
               make_timestamp(CAST(round("values"[3][i] * 1e6) AS BIGINT)) AS version,
               "values"[4][i] AS forecast_kw
        FROM (SELECT *, unnest(generate_series(1, len("values"[1]))) AS i FROM forecast_envelopes
              WHERE key.asset_id IS NOT NULL AND len("values") >= 4
                AND "values"[1] IS NOT NULL AND "values"[2] IS NOT NULL AND "values"[3] IS NOT NULL AND "values"[4] IS NOT NULL
                AND len("values"[1]) = len("values"[2]) AND len("values"[1]) = len("values"[3])
                AND len("values"[1]) = len("values"[4]) AND len("values"[1]) > 0)
        WHERE "values"[4][i] IS NOT NULL AND NOT isnan("values"[4][i])
    )
    SELECT asset_id, arg_max(type_id, (fetched_at, forecast_kw, delivery_end, type_id)) AS type_id, delivery_start,
           arg_max(delivery_end, (fetched_at, forecast_kw, delivery_end, type_id)) AS delivery_end, version,
           arg_max(forecast_kw, (fetched_at, forecast_kw, delivery_end, type_id)) AS forecast_kw, max(fetched_at) AS fetched_at
    FROM points GROUP BY asset_id, delivery_start, version
),
meter_map AS (
    SELECT DISTINCT metering_point_id, asset_id FROM contract_snapshots
    WHERE metering_point_id IS NOT NULL AND asset_id IS NOT NULL
),
readings AS (
    WITH rows AS (
        SELECT regexp_extract(file_name, '^final_production_(.+)_([0-9]{8})\.csv$', 1) AS metering_point_id,
               strptime(regexp_extract(file_name, '^final_production_(.+)_([0-9]{8})\.csv$', 2), '%Y%m%d')::DATE AS file_date,
               CAST(replace(delivery_start, ' UTC', '') AS TIMESTAMP) AS delivery_start, value_kw
        FROM meter_readings WHERE value_kw IS NOT NULL
    )
    SELECT metering_point_id, delivery_start, arg_max(file_date, (file_date, value_kw)) AS file_date,
           arg_max(value_kw, (file_date, value_kw)) AS final_kw
    FROM rows GROUP BY metering_point_id, delivery_start
),
final AS (
    SELECT m.asset_id, r.delivery_start, r.final_kw FROM readings r JOIN meter_map m USING (metering_point_id)
)
, d AS (
    SELECT CASE WHEN p.asset_id LIKE '%WND%' THEN 'wind' ELSE 'solar' END AS technology,
           CAST(floor(date_diff('microsecond', p.version, p.delivery_start) / 3600000000.0) AS INTEGER) AS lead_hours,
           p.forecast_kw - f.final_kw AS diff
    FROM points p JOIN final f ON f.asset_id = p.asset_id AND f.delivery_start = p.delivery_start
)
SELECT technology, lead_hours, count(*) AS points, avg(abs(diff)) AS mae_kw, avg(diff) AS bias_kw,
       sqrt(avg(diff * diff)) AS rmse_kw
FROM d WHERE lead_hours BETWEEN 0 AND 48 GROUP BY 1, 2
