-- Best estimate per asset and slot by priority: final, live, curtailed (0), forecast.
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
