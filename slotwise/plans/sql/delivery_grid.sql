-- Quarter-hour slots of each Berlin delivery day of the latest forecast.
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
)
, days AS (SELECT DISTINCT CAST(timezone('Europe/Berlin', timezone('UTC', delivery_start)) AS DATE) AS local_date FROM latest)
SELECT local_date, CAST(row_number() OVER (PARTITION BY local_date ORDER BY s) - 1 AS INTEGER) AS slot_index,
       s AS delivery_start
FROM (SELECT local_date,
             unnest(generate_series(timezone('UTC', timezone('Europe/Berlin', CAST(local_date AS TIMESTAMP))),
                                    timezone('UTC', timezone('Europe/Berlin', CAST(local_date + 1 AS TIMESTAMP))) - INTERVAL 15 MINUTE,
                                    INTERVAL 15 MINUTE)) AS s
      FROM days)
