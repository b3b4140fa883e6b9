-- Deduplicated public tape with Berlin delivery date and publication delay.
WITH tape AS (
    SELECT trade_id, timezone('UTC', delivery_start) AS delivery_start, timezone('UTC', delivery_end) AS delivery_end,
           product, volume_mw, price_eur_mwh, timezone('UTC', executed_at) AS executed_at,
           timezone('UTC', published_at) AS published_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY published_at) AS rn FROM market_trades)
    WHERE rn = 1
)
SELECT *, CAST(timezone('Europe/Berlin', timezone('UTC', delivery_start)) AS DATE) AS delivery_date,
       date_diff('microsecond', executed_at, published_at) / 1e6 AS delay_s
FROM tape
