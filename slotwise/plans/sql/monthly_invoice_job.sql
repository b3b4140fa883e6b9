-- Contract invoice per Berlin month: payout, fee, redispatch, 19% VAT.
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
contracts AS (
    WITH rows AS (
        SELECT contract_id, strptime(regexp_extract(source_file, '^asset_contracts_([0-9]{8}_[0-9]{6})\.csv$', 1), '%Y%m%d_%H%M%S') AS snapshot_ts,
               source_file, asset_id, metering_point_id, capacity AS capacity_mw, technology, contract_begin, contract_end,
               lower(trim(price_model)) AS price_model, price, lower(trim(fee_model)) AS fee_model, fee, fee_percent
        FROM contract_snapshots WHERE contract_id IS NOT NULL
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY snapshot_ts DESC, source_file DESC) AS rn FROM rows
    )
    SELECT contract_id, snapshot_ts, asset_id, metering_point_id, capacity_mw, technology, contract_begin, contract_end,
           price_model, price, fee_model, fee, fee_percent
    FROM ranked WHERE rn = 1
),
vwap AS (
    WITH tape AS (
        SELECT trade_id, timezone('UTC', delivery_start) AS delivery_start, timezone('UTC', delivery_end) AS delivery_end,
               product, volume_mw, price_eur_mwh, timezone('UTC', executed_at) AS executed_at,
               timezone('UTC', published_at) AS published_at
        FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY published_at) AS rn FROM market_trades)
        WHERE rn = 1
    )
    , slots AS (
        SELECT price_eur_mwh, volume_mw,
               unnest(generate_series(delivery_start, delivery_end - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS slot
        FROM tape WHERE delivery_end > delivery_start
    )
    SELECT slot AS delivery_start, sum(price_eur_mwh * volume_mw) / nullif(sum(volume_mw), 0) AS vwap_eur_mwh,
           sum(volume_mw) AS volume_mw, count(*) AS trades
    FROM slots GROUP BY slot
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
),
cslots AS (
    SELECT b.asset_id, b.delivery_start, b.best_kw / 1000.0 * 0.25 AS mwh,
           strftime(timezone('Europe/Berlin', timezone('UTC', b.delivery_start)), '%Y-%m') AS month,
           c.contract_id, c.price_model, c.price, c.fee_model, c.fee, c.fee_percent, c.capacity_mw, v.vwap_eur_mwh AS vwap,
           comp.compensation_eur AS redispatch
    FROM best b
    JOIN contracts c ON c.asset_id = b.asset_id
         AND c.contract_begin <= CAST(timezone('Europe/Berlin', timezone('UTC', b.delivery_start)) AS DATE)
         AND (c.contract_end IS NULL OR CAST(timezone('Europe/Berlin', timezone('UTC', b.delivery_start)) AS DATE) <= c.contract_end)
    LEFT JOIN vwap v ON v.delivery_start = b.delivery_start
    LEFT JOIN comp ON comp.asset_id = b.asset_id AND comp.delivery_start = b.delivery_start
),
sums AS (
    SELECT contract_id, month, any_value(asset_id) AS asset_id, sum(mwh) AS energy_mwh, count(*) AS slots,
           count(*) FILTER (WHERE vwap IS NULL) AS no_vwap, sum(mwh * vwap) AS market_value,
           coalesce(sum(redispatch), 0.0) AS redispatch_eur, any_value(price_model) AS price_model,
           any_value(price) AS price, any_value(fee_model) AS fee_model, any_value(fee) AS fee,
           any_value(fee_percent) AS fee_percent, any_value(capacity_mw) AS capacity_mw
    FROM cslots GROUP BY contract_id, month
),
money AS (
    SELECT *,
           CASE WHEN price_model = 'fixed' AND price IS NOT NULL THEN 0
                WHEN price_model = 'market' THEN no_vwap ELSE slots END AS unpriced_slots,
           CASE WHEN price_model = 'fixed' AND price IS NOT NULL THEN energy_mwh * price
                WHEN price_model = 'market' AND no_vwap = 0 THEN market_value END AS payout_eur,
           CASE WHEN fee_model = 'fixed_as_produced' THEN energy_mwh * fee
                WHEN fee_model = 'fixed_for_capacity' THEN capacity_mw * fee
                WHEN fee_model = 'percent_of_market' AND no_vwap = 0 THEN market_value * fee_percent / 100.0 END AS fee_eur
    FROM sums
)
SELECT contract_id, asset_id, month, energy_mwh,
       CASE WHEN payout_eur IS NOT NULL AND fee_eur IS NOT NULL THEN CAST(round(CAST(payout_eur AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS payout_eur,
       CASE WHEN payout_eur IS NOT NULL AND fee_eur IS NOT NULL THEN CAST(round(CAST(fee_eur AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS fee_eur,
       CASE WHEN payout_eur IS NOT NULL AND fee_eur IS NOT NULL THEN CAST(round(CAST(redispatch_eur AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS redispatch_eur,
       CASE WHEN payout_eur IS NOT NULL AND fee_eur IS NOT NULL THEN CAST(round(CAST(payout_eur - fee_eur + redispatch_eur AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS net_eur,
       CASE WHEN payout_eur IS NOT NULL AND fee_eur IS NOT NULL THEN CAST(round(CAST((payout_eur - fee_eur + redispatch_eur) * 0.19 AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS vat_eur,
       CASE WHEN payout_eur IS NOT NULL AND fee_eur IS NOT NULL THEN CAST(round(CAST((payout_eur - fee_eur + redispatch_eur) * 1.19 AS DECIMAL(38, 9)), 2) AS DOUBLE) END AS gross_eur,
       CASE WHEN payout_eur IS NOT NULL AND fee_eur IS NOT NULL THEN 'ok' ELSE 'unpriced' END AS status
FROM money
