-- How often each model name was configured and run.
WITH configured AS (
    SELECT coalesce(model_cfg['name'], 'random_forest') AS model_type, count(*) AS n FROM configs GROUP BY ALL
), executed AS (
    SELECT params['model_type'] AS model_type, count(*) AS n FROM runs WHERE model_type IS NOT NULL GROUP BY ALL
)
SELECT model_type, model_catalog.model_family IS NOT NULL AS in_catalog,
       coalesce(model_catalog.model_family, 'other') AS model_family, description,
       CASE WHEN in_catalog
            THEN coalesce(array_to_string([e.key || '=' || e.value
                 FOR e IN list_sort(map_entries(default_params))], ','), '')
       END AS default_settings,
       coalesce(configured.n, 0) AS n_configs, coalesce(executed.n, 0) AS n_runs
FROM model_catalog FULL JOIN configured USING (model_type) FULL JOIN executed USING (model_type)
