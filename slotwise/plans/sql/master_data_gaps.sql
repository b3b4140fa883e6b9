-- Orphans and missing links between assets, contracts and meter data.
WITH assets AS (
    WITH rows AS (
        SELECT asset_id, strptime(regexp_extract(source_file, '^technical_data_(.+)Z\.json$', 1), '%Y-%m-%dT%H%M%S') AS snapshot_ts,
               source_file, name, type, status, owner.name AS owner_name,
               coalesce(technical_attributes.capacity_kw, 0.0) AS capacity_kw,
               technical_attributes.commissioning_date AS commissioning_date,
               technical_attributes.turbine_count AS turbine_count
        FROM asset_snapshots WHERE asset_id IS NOT NULL AND asset_id <> ''
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY snapshot_ts DESC, source_file DESC,
                                     name DESC, type DESC, status DESC, owner_name DESC, capacity_kw DESC) AS rn
        FROM rows
    )
    SELECT asset_id, snapshot_ts, name, type, status, owner_name, capacity_kw, capacity_kw / 1000.0 AS capacity_mw,
           commissioning_date, turbine_count
    FROM ranked WHERE rn = 1
),
contracts AS (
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
),
meters AS (
    WITH rows AS (
        SELECT regexp_extract(file_name, '^final_production_(.+)_([0-9]{8})\.csv$', 1) AS metering_point_id,
               strptime(regexp_extract(file_name, '^final_production_(.+)_([0-9]{8})\.csv$', 2), '%Y%m%d')::DATE AS file_date,
               CAST(replace(delivery_start, ' UTC', '') AS TIMESTAMP) AS delivery_start, value_kw
        FROM meter_readings WHERE value_kw IS NOT NULL
    )
    SELECT metering_point_id, delivery_start, arg_max(file_date, (file_date, value_kw)) AS file_date,
           arg_max(value_kw, (file_date, value_kw)) AS final_kw
    FROM rows GROUP BY metering_point_id, delivery_start
)
SELECT 'asset_without_contract' AS issue, asset_id AS subject_id FROM assets
WHERE asset_id NOT IN (SELECT asset_id FROM contracts WHERE asset_id IS NOT NULL)
UNION
SELECT 'contract_without_asset', contract_id FROM contracts
WHERE asset_id IS NULL OR asset_id NOT IN (SELECT asset_id FROM assets)
UNION
SELECT 'meter_without_contract', metering_point_id FROM meters
WHERE metering_point_id NOT IN (SELECT metering_point_id FROM contracts WHERE metering_point_id IS NOT NULL)
UNION
SELECT 'contract_without_meter_data', contract_id FROM contracts
WHERE metering_point_id IS NULL OR metering_point_id NOT IN (SELECT metering_point_id FROM meters)
