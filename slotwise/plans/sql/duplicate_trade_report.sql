-- Trade ids on more than one row, per source, and whether the rows agree.
SELECT 'market' AS source, trade_id, count(*) AS copies,
       count(DISTINCT (delivery_start, delivery_end, product, volume_mw, price_eur_mwh, executed_at, published_at)) = 1 AS identical
FROM market_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1
UNION ALL
SELECT 'own' AS source, trade_id, count(*) AS copies,
       count(DISTINCT (side, delivery_start, delivery_end, volume_mw, price_eur_mwh, executed_at)) = 1 AS identical
FROM own_trades WHERE trade_id IS NOT NULL GROUP BY trade_id HAVING count(*) > 1
