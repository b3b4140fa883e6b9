-- Tradeable forecast energy against energy sold per slot.
WITH tradeable AS (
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
    SELECT asset_id, delivery_start, max(version) AS version,
           arg_max(forecast_kw, (version, fetched_at, forecast_kw, delivery_end)) AS forecast_kw
    FROM points WHERE version <= delivery_start - INTERVAL 15 MINUTE GROUP BY asset_id, delivery_start
),
prepared AS (
    WITH counted AS (
        SELECT * FROM own_trades WHERE trade_id IS NULL
        UNION ALL
        SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY line_no, file_name) AS rn
            FROM own_trades WHERE trade_id IS NOT NULL) WHERE rn = 1
    ), p AS (
        SELECT file_name, line_no, trade_id, lower(trim(side)) AS side_norm,
               timezone('UTC', delivery_start) AS delivery_start,
               timezone('UTC', delivery_end) AS delivery_end, volume_mw, price_eur_mwh
        FROM counted
    ), s AS (
        SELECT *, CASE side_norm WHEN 'sell' THEN 1 WHEN 'buy' THEN -1 END AS sign,
               CASE WHEN delivery_end IS NULL THEN 0.25
                    ELSE date_diff('microsecond', delivery_start, delivery_end) / 3600000000.0 END AS hours
        FROM p
    )
    SELECT file_name, line_no, trade_id, side_norm, sign, delivery_start, delivery_end, hours,
           volume_mw, price_eur_mwh, volume_mw * sign AS signed_volume_mw,
           volume_mw * price_eur_mwh * sign * hours AS revenue_eur,
           'A' || lpad(CAST(((line_no - 3) % 10 + 10) % 10 + 1 AS VARCHAR), 2, '0') AS book_id
    FROM s
),
split AS (
    SELECT file_name, line_no, trade_id, slot_start, sign, volume_mw, price_eur_mwh,
           sign * volume_mw * price_eur_mwh * 0.25 AS slot_revenue_eur
    FROM (
        SELECT *, unnest(CASE
            WHEN delivery_end IS NULL THEN [time_bucket(INTERVAL 15 MINUTE, delivery_start)]
            WHEN delivery_end > delivery_start THEN generate_series(delivery_start, delivery_end - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)
            ELSE [] END) AS slot_start
        FROM prepared)
)
, f AS (SELECT delivery_start, sum(forecast_kw / 1000.0 * 0.25) AS forecast_mwh FROM tradeable GROUP BY 1),
s AS (SELECT slot_start AS delivery_start, sum(sign * volume_mw * 0.25) AS sold_mwh FROM split WHERE sign IS NOT NULL GROUP BY 1)
SELECT coalesce(f.delivery_start, s.delivery_start) AS delivery_start, coalesce(f.forecast_mwh, 0) AS forecast_mwh,
       coalesce(s.sold_mwh, 0) AS sold_mwh, coalesce(f.forecast_mwh, 0) - coalesce(s.sold_mwh, 0) AS open_mwh
FROM f FULL OUTER JOIN s ON f.delivery_start = s.delivery_start
