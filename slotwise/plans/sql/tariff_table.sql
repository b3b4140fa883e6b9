-- Flat tariff per known asset with independent price and fee overrides.
WITH assets AS (
    SELECT DISTINCT asset_id FROM asset_snapshots WHERE asset_id IS NOT NULL AND asset_id <> ''
), o AS (
    SELECT asset_id,
           arg_max(price, (file_name, price)) FILTER (WHERE price IS NOT NULL) AS price,
           arg_max(fee, (file_name, fee)) FILTER (WHERE fee IS NOT NULL) AS fee
    FROM tariff_overrides GROUP BY asset_id
)
SELECT a.asset_id,
       coalesce(o.price, CASE WHEN a.asset_id LIKE '%WND%' THEN 45.0 ELSE 50.0 END) AS price_eur_mwh,
       coalesce(o.fee, CASE WHEN a.asset_id LIKE '%WND%' THEN 2.0 ELSE 2.5 END) AS fee_eur_mwh
FROM assets a LEFT JOIN o USING (asset_id)
