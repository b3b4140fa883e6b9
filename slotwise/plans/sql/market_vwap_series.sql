-- Market VWAP per covered quarter-hour slot over distinct trades.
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
