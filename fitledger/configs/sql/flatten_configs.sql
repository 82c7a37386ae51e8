-- Configurations as dotted settings.
WITH settings AS (
    SELECT config_id, 'model.' || entry.key AS setting, entry.value
    FROM configs, unnest(map_entries(model_cfg)) AS t(entry)
    UNION ALL
    SELECT config_id, 'training.' || entry.key AS setting, entry.value
    FROM configs, unnest(map_entries(training_cfg)) AS t(entry)
    UNION ALL
    SELECT config_id, 'data.' || entry.key AS setting, entry.value
    FROM configs, unnest(map_entries(data_cfg)) AS t(entry)
    WHERE NOT starts_with(entry.key, '_')
    UNION ALL
    SELECT config_id, 'experiment_name', coalesce(experiment, 'default') FROM configs
    UNION ALL
    SELECT config_id, 'tags', array_to_string(tags, ',') FROM configs WHERE list_count(tags) > 0
)
SELECT config_id, setting, value AS setting_value FROM settings
