-- Compensation price per slot from the latest file listing it.
WITH rows AS (
    SELECT CAST(regexp_extract(file_name, '^redispatch_compensation_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS file_date,
           CAST(replace(delivery_start, ' UTC', '') AS TIMESTAMP) AS delivery_start,
           CAST(replace(delivery_end, ' UTC', '') AS TIMESTAMP) AS delivery_end, price_eur_mwh
    FROM compensation_prices WHERE price_eur_mwh IS NOT NULL
)
SELECT delivery_start, arg_max(delivery_end, (file_date, price_eur_mwh)) AS delivery_end,
       arg_max(price_eur_mwh, (file_date, price_eur_mwh)) AS price_eur_mwh, max(file_date) AS file_date
FROM rows WHERE delivery_start IS NOT NULL GROUP BY delivery_start
