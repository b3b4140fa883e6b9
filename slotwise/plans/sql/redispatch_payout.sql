-- Forecast energy of each distinct event slot times the event price, per asset.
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
, events AS (
    SELECT DISTINCT asset_id, CAST(timezone('UTC', CAST(delivery_start AS TIMESTAMPTZ)) AS TIMESTAMP) AS delivery_start,
           compensation_price FROM redispatch_events
)
SELECT e.asset_id, count(*) AS event_slots, count(*) FILTER (WHERE l.forecast_kw IS NULL) AS unpriced_slots,
       CASE WHEN count(*) FILTER (WHERE l.forecast_kw IS NULL) = 0
            THEN coalesce(sum(l.forecast_kw / 1000.0 * 0.25 * e.compensation_price), 0) END AS payout_eur
FROM events e LEFT JOIN latest l ON l.asset_id = e.asset_id AND l.delivery_start = e.delivery_start
GROUP BY e.asset_id
