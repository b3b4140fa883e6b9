-- Latest forecast energy of each curtailed asset slot times that slot's price.
WITH latest AS (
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
    SELECT asset_id, delivery_start,
           arg_max(delivery_end, (version, fetched_at, forecast_kw, delivery_end)) AS delivery_end,
           max(version) AS version,
           arg_max(forecast_kw, (version, fetched_at, forecast_kw, delivery_end)) AS forecast_kw
    FROM points WHERE version <= delivery_start GROUP BY asset_id, delivery_start
),
meter_map AS (
    SELECT DISTINCT metering_point_id, asset_id FROM contract_snapshots
    WHERE metering_point_id IS NOT NULL AND asset_id IS NOT NULL
),
flags AS (
    SELECT regexp_extract(file_name, '^redispatch_flag_(.+)_([0-9]{8}_[0-9]{4})\.csv$', 1) AS metering_point_id,
           CAST(replace(replace(delivery_start, 'T', ' '), 'Z', '') AS TIMESTAMP) AS delivery_start,
           max(CAST(replace(replace(delivery_end, 'T', ' '), 'Z', '') AS TIMESTAMP)) AS delivery_end
    FROM redispatch_flags WHERE is_redispatched = 1 GROUP BY 1, 2
),
prices AS (
    WITH rows AS (
        SELECT CAST(regexp_extract(file_name, '^redispatch_compensation_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS file_date,
               CAST(replace(delivery_start, ' UTC', '') AS TIMESTAMP) AS delivery_start,
               CAST(replace(delivery_end, ' UTC', '') AS TIMESTAMP) AS delivery_end, price_eur_mwh
        FROM compensation_prices WHERE price_eur_mwh IS NOT NULL
    )
    SELECT delivery_start, arg_max(delivery_end, (file_date, price_eur_mwh)) AS delivery_end,
           arg_max(price_eur_mwh, (file_date, price_eur_mwh)) AS price_eur_mwh, max(file_date) AS file_date
    FROM rows WHERE delivery_start IS NOT NULL GROUP BY delivery_start
)
SELECT m.asset_id, f.metering_point_id, f.delivery_start, l.forecast_kw / 1000.0 * 0.25 AS forecast_mwh,
       p.price_eur_mwh, l.forecast_kw / 1000.0 * 0.25 * p.price_eur_mwh AS compensation_eur
FROM flags f JOIN meter_map m USING (metering_point_id)
LEFT JOIN latest l ON l.asset_id = m.asset_id AND l.delivery_start = f.delivery_start
LEFT JOIN prices p ON p.delivery_start = f.delivery_start
