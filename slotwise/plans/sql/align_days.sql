-- Resampled measurements shifted by whole days onto the first forecast day.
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
, shift AS (
    SELECT coalesce(CAST((SELECT min(CAST(timezone('Europe/Berlin', timezone('UTC', delivery_start)) AS DATE)) FROM latest)
                       - (SELECT min(CAST(timezone('Europe/Berlin', timezone('UTC', delivery_start)) AS DATE)) FROM measured)
                         AS INTEGER), 0) AS shift_days
)
SELECT asset_id, delivery_start + to_days(shift_days) AS delivery_start, mean_kw AS measured_kw, shift_days
FROM measured, shift
