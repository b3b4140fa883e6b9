-- Rows arriving more than 60 minutes after they were due, per source and Berlin day.
WITH d AS (
    SELECT 'live' AS source,
           strptime(regexp_extract(file_name, '_([0-9]{8}T[0-9]{4})\.json$', 1), '%Y%m%dT%H%M') + INTERVAL 1 HOUR AS due,
           timezone('UTC', arrived_at) AS arrival
    FROM live_files
    UNION ALL
    SELECT 'forecast', CASE WHEN NOT isnan("values"[3][1]) THEN make_timestamp(CAST("values"[3][1] * 1e6 AS BIGINT)) END,
           timezone('UTC', fetched_at)
    FROM forecast_envelopes
    UNION ALL
    SELECT 'market', timezone('UTC', executed_at), timezone('UTC', published_at) FROM market_trades
)
SELECT source, CAST(timezone('Europe/Berlin', timezone('UTC', due)) AS DATE) AS local_date, count(*) AS "rows",
       count(*) FILTER (WHERE date_diff('microsecond', due, arrival) / 6e7 > 60) AS late_rows,
       max(date_diff('microsecond', due, arrival) / 6e7) AS max_delay_minutes
FROM d GROUP BY 1, 2
