-- Contract terms per change of a snapshot, with validity interval.
WITH rows AS (
    SELECT DISTINCT contract_id,
           strptime(regexp_extract(source_file, '^asset_contracts_([0-9]{8}_[0-9]{6})\.csv$', 1), '%Y%m%d_%H%M%S') AS snapshot_ts,
           asset_id, metering_point_id, capacity, technology, contract_begin, contract_end,
           lower(trim(price_model)) AS price_model, price, lower(trim(fee_model)) AS fee_model, fee, fee_percent
    FROM contract_snapshots WHERE contract_id IS NOT NULL
), terms AS (
    SELECT contract_id, snapshot_ts,
           max((asset_id, metering_point_id, capacity, technology, contract_begin, contract_end, price_model, price,
                fee_model, fee, fee_percent)) AS t
    FROM rows GROUP BY 1, 2
), changes AS (
    SELECT *, lag(t) OVER (PARTITION BY contract_id ORDER BY snapshot_ts) AS prev FROM terms
), kept AS (
    SELECT * FROM changes WHERE prev IS NULL OR t IS DISTINCT FROM prev
)
SELECT contract_id, snapshot_ts AS valid_from,
       lead(snapshot_ts) OVER (PARTITION BY contract_id ORDER BY snapshot_ts) AS valid_to,
       t[7] AS price_model, t[8] AS price, t[9] AS fee_model, t[10] AS fee, t[11] AS fee_percent,
       t[5] AS contract_begin, t[6] AS contract_end
FROM kept
