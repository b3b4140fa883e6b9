-- Liquidity per delivery start and product over distinct trades.
WITH tape AS (
    SELECT trade_id, timezone('UTC', delivery_start) AS delivery_start, timezone('UTC', delivery_end) AS delivery_end,
           product, volume_mw, price_eur_mwh, timezone('UTC', executed_at) AS executed_at,
           timezone('UTC', published_at) AS published_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY published_at) AS rn FROM market_trades)
    WHERE rn = 1
)
SELECT delivery_start, product, count(*) AS trades, sum(volume_mw) AS volume_mw,
       sum(price_eur_mwh * volume_mw) / nullif(sum(volume_mw), 0) AS vwap_eur_mwh,
       min(price_eur_mwh) AS min_price, max(price_eur_mwh) AS max_price,
       min(executed_at) AS first_exec, max(executed_at) AS last_exec
FROM tape GROUP BY delivery_start, product
