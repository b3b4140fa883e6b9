-- Final table of the own-trade stream: the PnL series.
WITH result AS (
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
    split AS (
        SELECT file_name, line_no, trade_id, slot_start, sign, volume_mw, price_eur_mwh,
               sign * volume_mw * price_eur_mwh * 0.25 AS slot_revenue_eur
        FROM (
            SELECT *, unnest(CASE
                WHEN delivery_end IS NULL THEN [time_bucket(INTERVAL 15 MINUTE, delivery_start)]
                WHEN delivery_end > delivery_start THEN generate_series(delivery_start, delivery_end - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)
                ELSE [] END) AS slot_start
            FROM prepared)
    )
    SELECT slot_start AS delivery_start, sum(slot_revenue_eur) AS pnl_eur, count(*) AS trades
    FROM split WHERE sign IS NOT NULL GROUP BY slot_start
)
SELECT * FROM result
