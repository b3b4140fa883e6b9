-- Distinct asset ids named in live files, sorted.
SELECT DISTINCT coalesce(nullif(key.asset_id, ''), nullif(key.entity_id, '')) AS asset_id FROM live_files WHERE coalesce(nullif(key.asset_id, ''), nullif(key.entity_id, '')) IS NOT NULL ORDER BY asset_id
