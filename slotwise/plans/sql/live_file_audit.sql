-- Rejected live files with their first failing check.
WITH checked AS (
    SELECT file_name, coalesce(nullif(key.asset_id, ''), nullif(key.entity_id, '')) AS asset_id,
           CASE WHEN "values" IS NULL OR len("values") = 0 THEN 'no_data'
                WHEN coalesce(nullif(key.asset_id, ''), nullif(key.entity_id, '')) IS NULL THEN 'no_id'
                WHEN len("values") < 2 THEN 'too_few_arrays'
                WHEN coalesce(len("values"[1]), 0) = 0 OR coalesce(len("values"[2]), 0) = 0 THEN 'empty_arrays'
                WHEN len("values"[1]) <> len("values"[2]) THEN 'unequal_lengths' END AS reason
    FROM live_files
)
SELECT file_name, max(asset_id) AS asset_id, reason FROM checked WHERE reason IS NOT NULL GROUP BY file_name, reason
