-- Energy, PnL, imbalance cost and redispatch per Berlin delivery day.
WITH best AS (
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
    ),
    flags AS (
        SELECT regexp_extract(file_name, '^redispatch_flag_(.+)_([0-9]{8}_[0-9]{4})\.csv$', 1) AS metering_point_id,
               CAST(replace(replace(delivery_start, 'T', ' '), 'Z', '') AS TIMESTAMP) AS delivery_start,
               max(CAST(replace(replace(delivery_end, 'T', ' '), 'Z', '') AS TIMESTAMP)) AS delivery_end
        FROM redispatch_flags WHERE is_redispatched = 1 GROUP BY 1, 2
    ),
    curtailed AS (
        SELECT DISTINCT m.asset_id, f.delivery_start FROM flags f JOIN meter_map m USING (metering_point_id)
    )
    , slots AS (
        SELECT asset_id, delivery_start FROM final UNION SELECT asset_id, delivery_start FROM measured
        UNION SELECT asset_id, delivery_start FROM latest
    )
    SELECT s.asset_id, s.delivery_start, f.final_kw, m.mean_kw AS live_kw, l.forecast_kw,
           c.asset_id IS NOT NULL AS is_curtailed,
           CASE WHEN f.final_kw IS NOT NULL THEN f.final_kw WHEN m.mean_kw IS NOT NULL THEN m.mean_kw
                WHEN c.asset_id IS NOT NULL THEN 0.0 ELSE l.forecast_kw END AS best_kw,
           CASE WHEN f.final_kw IS NOT NULL THEN 'final' WHEN m.mean_kw IS NOT NULL THEN 'live'
                WHEN c.asset_id IS NOT NULL THEN 'redispatch' ELSE 'forecast' END AS data_source
    FROM slots s
    LEFT JOIN final f ON f.asset_id = s.asset_id AND f.delivery_start = s.delivery_start
    LEFT JOIN measured m ON m.asset_id = s.asset_id AND m.delivery_start = s.delivery_start
    LEFT JOIN latest l ON l.asset_id = s.asset_id AND l.delivery_start = s.delivery_start
    LEFT JOIN curtailed c ON c.asset_id = s.asset_id AND c.delivery_start = s.delivery_start
),
pnl AS (
    WITH prepared AS (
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
    SELECT slot_start AS delivery_start, sum(slot_revenue_eur) AS pnl_eur, count(*) AS trades
    FROM split WHERE sign IS NOT NULL GROUP BY slot_start
),
costs AS (
    WITH best AS (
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
        ),
        flags AS (
            SELECT regexp_extract(file_name, '^redispatch_flag_(.+)_([0-9]{8}_[0-9]{4})\.csv$', 1) AS metering_point_id,
                   CAST(replace(replace(delivery_start, 'T', ' '), 'Z', '') AS TIMESTAMP) AS delivery_start,
                   max(CAST(replace(replace(delivery_end, 'T', ' '), 'Z', '') AS TIMESTAMP)) AS delivery_end
            FROM redispatch_flags WHERE is_redispatched = 1 GROUP BY 1, 2
        ),
        curtailed AS (
            SELECT DISTINCT m.asset_id, f.delivery_start FROM flags f JOIN meter_map m USING (metering_point_id)
        )
        , slots AS (
            SELECT asset_id, delivery_start FROM final UNION SELECT asset_id, delivery_start FROM measured
            UNION SELECT asset_id, delivery_start FROM latest
        )
        SELECT s.asset_id, s.delivery_start, f.final_kw, m.mean_kw AS live_kw, l.forecast_kw,
               c.asset_id IS NOT NULL AS is_curtailed,
               CASE WHEN f.final_kw IS NOT NULL THEN f.final_kw WHEN m.mean_kw IS NOT NULL THEN m.mean_kw
                    WHEN c.asset_id IS NOT NULL THEN 0.0 ELSE l.forecast_kw END AS best_kw,
               CASE WHEN f.final_kw IS NOT NULL THEN 'final' WHEN m.mean_kw IS NOT NULL THEN 'live'
                    WHEN c.asset_id IS NOT NULL THEN 'redispatch' ELSE 'forecast' END AS data_source
        FROM slots s
        LEFT JOIN final f ON f.asset_id = s.asset_id AND f.delivery_start = s.delivery_start
        LEFT JOIN measured m ON m.asset_id = s.asset_id AND m.delivery_start = s.delivery_start
        LEFT JOIN latest l ON l.asset_id = s.asset_id AND l.delivery_start = s.delivery_start
        LEFT JOIN curtailed c ON c.asset_id = s.asset_id AND c.delivery_start = s.delivery_start
    ),
    tradeable AS (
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
    prices AS (
        WITH prices AS (
            WITH rows AS (
                SELECT regexp_extract(file_name, '^imbalance_price_(final|estimate)_([0-9]{8}_[0-9]{6})\.csv$', 1) AS kind,
                       strptime(regexp_extract(file_name, '^imbalance_price_(final|estimate)_([0-9]{8}_[0-9]{6})\.csv$', 2), '%Y%m%d_%H%M%S') AS published_at,
                       strptime(datum || ' ' || von, '%d.%m.%Y %H:%M') AS delivery_start,
                       strptime(datum || ' ' || bis, '%d.%m.%Y %H:%M') + CASE WHEN bis = '00:00' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS delivery_end,
                       CAST(CAST(replace(trim(rebap_unterdeckt), ',', '.') AS DECIMAL(20, 6)) AS DOUBLE) AS short_price,
                       CAST(CAST(replace(trim(rebap_ueberdeckt), ',', '.') AS DECIMAL(20, 6)) AS DOUBLE) AS long_price
                FROM imbalance_prices
                WHERE zeitzone = 'UTC' AND regexp_full_match(trim(rebap_unterdeckt), '-?[0-9]+(,[0-9]+)?')
                  AND regexp_full_match(trim(rebap_ueberdeckt), '-?[0-9]+(,[0-9]+)?')
            )
            SELECT kind, delivery_start, arg_max(delivery_end, (published_at, short_price, long_price)) AS delivery_end,
                   arg_max(short_price, (published_at, short_price, long_price)) AS short_price,
                   arg_max(long_price, (published_at, short_price, long_price)) AS long_price
            FROM rows WHERE kind <> '' AND delivery_start IS NOT NULL GROUP BY kind, delivery_start
        )
        SELECT delivery_start,
               arg_max(short_price, (kind = 'final', short_price, long_price)) AS short_price,
               arg_max(long_price, (kind = 'final', short_price, long_price)) AS long_price,
               CASE WHEN bool_or(kind = 'final') THEN 'final' ELSE 'estimate' END AS price_source
        FROM prices GROUP BY delivery_start
    )
    , v AS (
        SELECT t.asset_id, t.delivery_start, t.forecast_kw, coalesce(b.best_kw, 0.0) AS actual_kw,
               (coalesce(b.best_kw, 0.0) - t.forecast_kw) / 1000.0 * 0.25 AS volume_mwh
        FROM tradeable t LEFT JOIN best b ON b.asset_id = t.asset_id AND b.delivery_start = t.delivery_start
    )
    SELECT v.asset_id, v.delivery_start, v.forecast_kw, v.actual_kw, v.volume_mwh,
           CASE WHEN v.volume_mwh < 0 THEN p.short_price ELSE p.long_price END AS price_eur_mwh, p.price_source,
           abs(v.volume_mwh) * CASE WHEN v.volume_mwh < 0 THEN p.short_price ELSE p.long_price END AS cost_eur
    FROM v LEFT JOIN prices p ON p.delivery_start = v.delivery_start
),
comp AS (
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
)
, parts AS (
    SELECT delivery_start, best_kw / 1000.0 * 0.25 AS e, NULL::DOUBLE AS p, NULL::DOUBLE AS i, NULL::DOUBLE AS r FROM best
    UNION ALL SELECT delivery_start, NULL, pnl_eur, NULL, NULL FROM pnl
    UNION ALL SELECT delivery_start, NULL, NULL, cost_eur, NULL FROM costs
    UNION ALL SELECT delivery_start, NULL, NULL, NULL, compensation_eur FROM comp
)
SELECT CAST(timezone('Europe/Berlin', timezone('UTC', delivery_start)) AS DATE) AS local_date,
       coalesce(sum(e), 0.0) AS energy_mwh, coalesce(sum(p), 0.0) AS pnl_eur,
       coalesce(sum(i), 0.0) AS imbalance_cost_eur, coalesce(sum(r), 0.0) AS redispatch_eur
FROM parts GROUP BY 1
