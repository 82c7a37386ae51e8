-- The best finished run of each experiment and model family.
WITH scored AS (
    SELECT experiment, coalesce(model_family, 'other') AS model_family, run_id, params['model_type'] AS model_type,
           metrics['r2_score'] AS r2_score
    FROM runs LEFT JOIN model_catalog ON model_catalog.model_type = params['model_type']
    WHERE status = 'FINISHED' AND isfinite(r2_score)
)
SELECT experiment, model_family, count(*) OVER (PARTITION BY experiment, model_family) AS n_runs, run_id, model_type,
       r2_score
FROM scored
QUALIFY row_number() OVER (PARTITION BY experiment, model_family ORDER BY r2_score DESC, run_id) = 1
