-- Technical data per asset from the newest snapshot listing it.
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
