-- The settings that differ between successive configurations of an experiment.
WITH settings AS (
    SELECT config_id, 'model.' || entry.key AS setting, entry.value
    FROM configs, unnest(map_entries(model_cfg)) AS t(entry)
    UNION ALL
    SELECT config_id, 'data.' || entry.key AS setting, entry.value
    FROM configs, unnest(map_entries(data_cfg)) AS t(entry)
    UNION ALL
    SELECT config_id, 'training.' || entry.key AS setting, entry.value
    FROM configs, unnest(map_entries(training_cfg)) AS t(entry)
), pairs AS (
    SELECT config_id, lag(config_id) OVER (PARTITION BY experiment ORDER BY submitted_at, config_id) AS prev_config_id
    FROM configs
    WHERE experiment IS NOT NULL
    QUALIFY prev_config_id IS NOT NULL
), newer AS (
    SELECT * FROM pairs JOIN settings USING (config_id)
), older AS (
    SELECT pairs.*, setting, value FROM pairs JOIN settings ON settings.config_id = prev_config_id
)
SELECT config_id, setting, prev_config_id,
       CASE WHEN older.setting IS NULL THEN 'added' WHEN newer.setting IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       older.value AS old_value, newer.value AS new_value
FROM newer FULL JOIN older USING (config_id, prev_config_id, setting)
WHERE change_type <> 'changed' OR older.value IS DISTINCT FROM newer.value
