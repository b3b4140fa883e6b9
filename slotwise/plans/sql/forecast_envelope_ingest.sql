-- All forecast points, one per asset, slot and version; latest fetch wins.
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
