-- Each configuration's run name and cache key, and the first one with the same model and parameters.
WITH given AS (
    SELECT config_id, coalesce(model_cfg['name'], 'random_forest') AS model_type,
           coalesce(list_sort([e FOR e IN map_entries(model_cfg) IF e.key <> 'name'
                AND e.value IS NOT NULL]), []) AS params
    FROM configs
)
SELECT config_id, array_to_string([model_type] || [e.key || '=' || e.value FOR e IN params], '_') AS run_name,
       'models/' || model_type || '_' || sha256(to_json({'model_type': model_type, 'params': params}))[:32]
           AS cache_key,
       min(config_id) OVER (PARTITION BY model_type, params) AS first_config_id
FROM given
