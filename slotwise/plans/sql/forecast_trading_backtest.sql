-- Sell the portfolio forecast and re-trade every revision: the position at each step is looked up from all versions.
WITH points AS (
    SELECT asset_id, delivery_start, version, arg_max(forecast_kw, (fetched_at, forecast_kw)) AS forecast_kw
    FROM (SELECT key.asset_id AS asset_id, fetched_at,
                 make_timestamp(CAST(round("values"[1][i] * 1e6) AS BIGINT)) AS delivery_start,
                 make_timestamp(CAST(round("values"[3][i] * 1e6) AS BIGINT)) AS version,
                 "values"[4][i] AS forecast_kw
          FROM (SELECT *, unnest(generate_series(1, len("values"[1]))) AS i FROM forecast_envelopes
                WHERE key.asset_id IS NOT NULL AND len("values") >= 4
                  AND "values"[1] IS NOT NULL AND "values"[2] IS NOT NULL AND "values"[3] IS NOT NULL AND "values"[4] IS NOT NULL
                  AND len("values"[1]) = len("values"[2]) AND len("values"[1]) = len("values"[3])
                  AND len("values"[1]) = len("values"[4]) AND len("values"[1]) > 0))
    WHERE forecast_kw IS NOT NULL AND NOT isnan(forecast_kw)
    GROUP BY ALL
), slots AS (SELECT DISTINCT delivery_start FROM points),
tape AS (SELECT DISTINCT ON (trade_id) * REPLACE (CAST(delivery_start AS TIMESTAMP) AS delivery_start,
            CAST(delivery_end AS TIMESTAMP) AS delivery_end, CAST(executed_at AS TIMESTAMP) AS executed_at) FROM market_trades),
steps AS (
    SELECT s.delivery_start, time_bucket(INTERVAL 15 MINUTE, t.executed_at) AS instant,
           sum(t.price_eur_mwh * t.volume_mw) / sum(t.volume_mw) AS price
    FROM slots s JOIN tape t ON t.delivery_start <= s.delivery_start AND s.delivery_start < t.delivery_end
    WHERE time_bucket(INTERVAL 15 MINUTE, t.executed_at) <= s.delivery_start - INTERVAL 15 MINUTE
    GROUP BY ALL HAVING sum(t.volume_mw) > 0
), moments AS (
    SELECT delivery_start, instant, price FROM steps
    UNION ALL SELECT delivery_start, delivery_start - INTERVAL 15 MINUTE, NULL FROM slots
), positions AS (
    SELECT m.delivery_start, m.instant, m.price, coalesce(sum(p.forecast_kw), 0) / 1000 AS position
    FROM moments m
    LEFT JOIN (SELECT DISTINCT delivery_start, asset_id FROM points) a ON a.delivery_start = m.delivery_start
    ASOF LEFT JOIN points p ON p.delivery_start = m.delivery_start AND p.asset_id = a.asset_id AND m.instant >= p.version
    GROUP BY ALL
), traded AS (
    SELECT *, position - coalesce(lag(position) OVER (PARTITION BY delivery_start ORDER BY instant), 0) AS change
    FROM positions WHERE price IS NOT NULL
), sums AS (
    SELECT delivery_start, count(*) AS steps, sum(abs(change)) * 0.25 AS turnover_mwh, sum(change * 0.25 * price) AS revenue_eur,
           arg_max(position, instant) * 0.25 AS sold_mwh
    FROM traded GROUP BY ALL
)
SELECT f.delivery_start, coalesce(steps, 0) AS steps, coalesce(turnover_mwh, 0) AS turnover_mwh,
       coalesce(revenue_eur, 0) AS revenue_eur, coalesce(sold_mwh, 0) AS sold_mwh, f.position * 0.25 AS final_mwh
FROM positions f LEFT JOIN sums ON sums.delivery_start = f.delivery_start
WHERE f.price IS NULL
