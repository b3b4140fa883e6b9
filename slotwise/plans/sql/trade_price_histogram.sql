-- Own trade counts in 20 equal-width price bins between min and max price.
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
)
, b AS (SELECT min(price_eur_mwh) AS lo, max(price_eur_mwh) AS hi FROM prepared WHERE price_eur_mwh IS NOT NULL),
bins AS (SELECT CAST(unnest(generate_series(1, 20)) AS INTEGER) AS bin, lo, hi FROM b WHERE lo IS NOT NULL),
counted AS (
    SELECT CASE WHEN b.hi = b.lo THEN 1
                ELSE least(CAST(floor((p.price_eur_mwh - b.lo) / ((b.hi - b.lo) / 20)) AS INTEGER) + 1, 20) END AS bin,
           count(*) AS trades
    FROM prepared p, b WHERE p.price_eur_mwh IS NOT NULL GROUP BY 1
)
SELECT bins.bin, CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * (hi - lo) / 20 END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + bins.bin * (hi - lo) / 20 END AS upper, coalesce(counted.trades, 0) AS trades
FROM bins LEFT JOIN counted USING (bin)
