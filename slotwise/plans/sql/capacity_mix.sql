-- Installed capacity and its share per technology.
WITH coded AS (
    WITH samples AS (
        WITH checked AS (
            SELECT file_name, arrived_at, key, "values",
                   CASE WHEN "values" IS NULL OR len("values") = 0 THEN 'no_data'
                        WHEN coalesce(nullif(key.asset_id, ''), nullif(key.entity_id, '')) IS NULL THEN 'no_id'
                        WHEN len("values") < 2 THEN 'too_few_arrays'
                        WHEN coalesce(len("values"[1]), 0) = 0 OR coalesce(len("values"[2]), 0) = 0 THEN 'empty_arrays'
                        WHEN len("values"[1]) <> len("values"[2]) THEN 'unequal_lengths' END AS reason
            FROM live_files
        ), latest AS (
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY arrived_at DESC,
                               len(list_filter("values"[2], lambda x: x IS NOT NULL)) DESC) AS rn
                           FROM checked WHERE reason IS NULL) WHERE rn = 1
        )
        SELECT coalesce(nullif(key.asset_id, ''), nullif(key.entity_id, '')) AS asset_id, file_name,
               make_timestamp(CAST(round("values"[1][i] * 1000) AS BIGINT)) AS ts, "values"[2][i] AS kw
        FROM (SELECT *, unnest(generate_series(1, len("values"[1]))) AS i FROM latest)
        WHERE "values"[2][i] IS NOT NULL AND NOT isnan("values"[2][i]) AND "values"[2][i] >= 0
          AND "values"[1][i] IS NOT NULL AND NOT isnan("values"[1][i])
    ),
    measured AS (
        SELECT asset_id, time_bucket(INTERVAL 15 MINUTE, ts) AS delivery_start, avg(kw) AS mean_kw, count(*) AS samples
        FROM samples GROUP BY 1, 2 HAVING count(*) >= 3
    ),
    latest AS (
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
    , joined AS (
        SELECT coalesce(m.asset_id, l.asset_id) AS asset_id, coalesce(m.delivery_start, l.delivery_start) AS delivery_start,
               coalesce(l.forecast_kw, 0.0) AS forecast_kw, coalesce(m.mean_kw, 0.0) AS measured_kw
        FROM measured m FULL OUTER JOIN latest l ON m.asset_id = l.asset_id AND m.delivery_start = l.delivery_start
    )
    SELECT asset_id,
           CASE WHEN asset_id LIKE '%WND%' THEN 'wind' WHEN asset_id LIKE '%SOL%' THEN 'solar' ELSE 'unknown' END AS asset_type,
           delivery_start, forecast_kw, measured_kw, greatest(forecast_kw, measured_kw) AS best_of_infeed_kw,
           CASE WHEN measured_kw > forecast_kw THEN 'measured' ELSE 'forecast' END AS data_source
    FROM joined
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
means AS (
    SELECT delivery_start, avg(price_eur_mwh) AS mean_price_eur_mwh, count(*) AS trades
    FROM prepared GROUP BY delivery_start
),
price AS (
    SELECT CASE WHEN count(*) > 0 THEN arg_min(mean_price_eur_mwh, delivery_start) ELSE 50.0 END AS p
    FROM means
),
register AS (
    WITH rows AS (
        SELECT asset_id, strptime(regexp_extract(source_file, '^technical_data_(.+)Z\.json$', 1), '%Y-%m-%dT%H%M%S') AS snapshot_ts,
               source_file, name, type, status, owner.name AS owner_name,
               coalesce(technical_attributes.capacity_kw, 0.0) AS capacity_kw,
               technical_attributes.commissioning_date AS commissioning_date,
               technical_attributes.turbine_count AS turbine_count
        FROM asset_snapshots WHERE asset_id IS NOT NULL AND asset_id <> ''
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY snapshot_ts DESC, source_file DESC,
                                     name DESC, type DESC, status DESC, owner_name DESC, capacity_kw DESC) AS rn
        FROM rows
    )
    SELECT asset_id, snapshot_ts, name, type, status, owner_name, capacity_kw, capacity_kw / 1000.0 AS capacity_mw,
           commissioning_date, turbine_count
    FROM ranked WHERE rn = 1
),
slots AS (
    SELECT c.asset_id,
           CASE WHEN r.asset_id IS NOT NULL
                THEN CASE WHEN c.asset_id LIKE '%WND%' THEN 'Wind' ELSE 'Solar' END || ' Farm ' || c.asset_id
                ELSE c.asset_id END AS asset_name,
           c.delivery_start, CAST(hour(timezone('Europe/Berlin', timezone('UTC', c.delivery_start))) AS INTEGER) AS hour,
           c.forecast_kw, CAST(round(CAST(c.best_of_infeed_kw AS DECIMAL(38, 9)), 2) AS DOUBLE) AS actual_kw,
           CAST(round(CAST(c.forecast_kw / 1000.0 * 0.25 AS DECIMAL(38, 9)), 4) AS DOUBLE) AS forecast_mwh,
           CAST(round(CAST(c.best_of_infeed_kw / 1000.0 * 0.25 AS DECIMAL(38, 9)), 4) AS DOUBLE) AS actual_mwh,
           CAST(round(CAST(price.p AS DECIMAL(38, 9)), 2) AS DOUBLE) AS market_price_eur_mwh,
           CAST(round(CAST(c.best_of_infeed_kw / 1000.0 * 0.25 * price.p AS DECIMAL(38, 9)), 2) AS DOUBLE) AS revenue_eur,
           CAST(round(CAST(abs(c.forecast_kw / 1000.0 * 0.25 - c.best_of_infeed_kw / 1000.0 * 0.25) * 50 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS imbalance_cost_eur,
           CAST(round(CAST(c.best_of_infeed_kw / 1000.0 * 0.25 * price.p - abs(c.forecast_kw / 1000.0 * 0.25 - c.best_of_infeed_kw / 1000.0 * 0.25) * 50 AS DECIMAL(38, 9)), 2) AS DOUBLE) AS net_revenue_eur,
           CASE WHEN c.asset_id LIKE '%WND%' THEN 'Wind' ELSE 'Solar' END AS asset_type,
           coalesce(r.capacity_mw, 0.0) AS capacity_mw
    FROM coded c CROSS JOIN price LEFT JOIN register r ON r.asset_id = c.asset_id
),
assets AS (
    SELECT asset_id, asset_name, asset_type, capacity_mw, sum(forecast_mwh) AS total_forecast_mwh,
           sum(actual_mwh) AS total_actual_mwh, sum(revenue_eur) AS total_revenue_eur,
           sum(imbalance_cost_eur) AS imbalance_cost_eur, sum(net_revenue_eur) AS net_revenue_eur,
           CAST(round(CAST(CASE WHEN sum(forecast_mwh) > 0 THEN (1 - abs(sum(forecast_mwh) - sum(actual_mwh)) / sum(forecast_mwh)) * 100 ELSE 0.0 END AS DECIMAL(38, 9)), 1) AS DOUBLE) AS forecast_accuracy_pct,
           CAST(round(CAST(CASE WHEN capacity_mw > 0 THEN sum(actual_mwh) / (capacity_mw * 24) * 100 ELSE 0.0 END AS DECIMAL(38, 9)), 1) AS DOUBLE) AS capacity_factor_pct
    FROM slots GROUP BY asset_id, asset_name, asset_type, capacity_mw
)
SELECT asset_type, sum(capacity_mw) AS capacity_mw,
       sum(capacity_mw) * 100.0 / nullif((SELECT sum(capacity_mw) FROM assets), 0) AS share_pct, count(*) AS assets
FROM assets GROUP BY asset_type
