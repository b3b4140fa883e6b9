-- Final table of the live stream: quarter-hour means of accepted samples.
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
)
SELECT * FROM measured
