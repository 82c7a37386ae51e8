-- The newest finished run with each configuration's experiment, model and effective settings.
WITH sides AS (
    SELECT config_id, NULL AS run_id, NULL AS start_time, experiment,
           coalesce(model_cfg['name'], 'random_forest') AS model_type, model_cfg AS given
    FROM configs
    UNION ALL
    SELECT NULL, run_id, start_time, experiment, params['model_type'], params FROM runs WHERE status = 'FINISHED'
), settled AS (
    SELECT *, to_json([coalesce(given[rule.param], default_params[rule.param]) FOR rule IN param_rules]) AS settings
    FROM sides LEFT JOIN model_catalog USING (model_type)
), newest AS (
    SELECT experiment, model_type, settings, first(run_id ORDER BY start_time DESC, run_id) AS reusable
    FROM settled
    WHERE run_id IS NOT NULL AND model_family IS NOT NULL
    GROUP BY ALL
)
SELECT config_id,
       CASE WHEN model_family IS NULL THEN 'unknown_model' WHEN reusable IS NULL THEN 'train'
            ELSE 'reuse' END AS action,
       reusable AS run_id
FROM settled LEFT JOIN newest USING (experiment, model_type, settings)
WHERE config_id IS NOT NULL
