-- Contract per id from the newest snapshot listing it, without e-mail.
WITH rows AS (
    SELECT contract_id, strptime(regexp_extract(source_file, '^asset_contracts_([0-9]{8}_[0-9]{6})\.csv$', 1), '%Y%m%d_%H%M%S') AS snapshot_ts,
           source_file, asset_id, metering_point_id, capacity AS capacity_mw, technology, contract_begin, contract_end,
           lower(trim(price_model)) AS price_model, price, lower(trim(fee_model)) AS fee_model, fee, fee_percent
    FROM contract_snapshots WHERE contract_id IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY snapshot_ts DESC, source_file DESC) AS rn FROM rows
)
SELECT contract_id, snapshot_ts, asset_id, metering_point_id, capacity_mw, technology, contract_begin, contract_end,
       price_model, price, fee_model, fee, fee_percent
FROM ranked WHERE rn = 1
