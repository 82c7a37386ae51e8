-- Catalog defaults overlaid by each configuration's own values.
WITH known AS (
    SELECT * FROM configs JOIN model_catalog ON model_type = coalesce(model_cfg['name'], 'random_forest')
), entries AS (
    SELECT config_id, model_type, unnest(map_entries(default_params)) AS entry, 'default' AS origin FROM known
    UNION ALL
    SELECT config_id, model_type, unnest(map_entries(model_cfg)), 'override' FROM known
)
SELECT config_id, entry.key AS param, model_type, entry.value AS param_value, origin
FROM entries
WHERE origin = 'default' OR (entry.key <> 'name' AND entry.value IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY config_id, entry.key ORDER BY origin = 'default') = 1
