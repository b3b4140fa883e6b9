-- Final imbalance price per slot where published, else the estimate.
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
