-- Own trade price against the market VWAP of the same product.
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
tape AS (
    SELECT trade_id, timezone('UTC', delivery_start) AS delivery_start, timezone('UTC', delivery_end) AS delivery_end,
           product, volume_mw, price_eur_mwh, timezone('UTC', executed_at) AS executed_at,
           timezone('UTC', published_at) AS published_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY published_at) AS rn FROM market_trades)
    WHERE rn = 1
)
, product AS (
    SELECT delivery_start, delivery_end, sum(price_eur_mwh * volume_mw) / nullif(sum(volume_mw), 0) AS market_vwap
    FROM tape GROUP BY 1, 2
)
SELECT p.file_name, p.line_no, p.trade_id, v.market_vwap,
       p.sign * (p.price_eur_mwh - v.market_vwap) * p.volume_mw * p.hours AS slippage_eur
FROM prepared p JOIN product v ON v.delivery_start = p.delivery_start AND v.delivery_end = p.delivery_end
WHERE p.sign IS NOT NULL AND p.delivery_end IS NOT NULL AND v.market_vwap IS NOT NULL
