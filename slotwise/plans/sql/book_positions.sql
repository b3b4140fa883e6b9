-- Net position per book: Long (net selling), Short or Balanced.
WITH books AS (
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
    SELECT book_id, coalesce(sum(revenue_eur), 0) AS revenue_eur, coalesce(sum(signed_volume_mw), 0) AS net_volume_mw,
           count(trade_id) AS num_trades, sum(volume_mw) AS total_volume_mw,
           sum(price_eur_mwh * volume_mw) / nullif(sum(volume_mw), 0) AS vwap_eur_mwh
    FROM prepared GROUP BY book_id
)
SELECT book_id, net_volume_mw,
       CASE WHEN net_volume_mw > 0 THEN 'Long' WHEN net_volume_mw < 0 THEN 'Short' ELSE 'Balanced' END AS position
FROM books
