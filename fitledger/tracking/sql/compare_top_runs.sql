-- Each experiment's ten best runs with metrics and parameters as columns.
WITH scored AS (
    SELECT *, CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score FROM runs
)
SELECT run_id, experiment,
       (row_number() OVER (PARTITION BY experiment ORDER BY r2_score DESC NULLS LAST, run_id))::INT AS rank_no,
       coalesce(run_name, '') AS run_name, status, r2_score AS metric_r2_score,
       CASE WHEN isfinite(metrics['rmse']) THEN metrics['rmse'] END AS metric_rmse,
       CASE WHEN isfinite(metrics['mae']) THEN metrics['mae'] END AS metric_mae,
       params['model_type'] AS param_model_type, params['alpha'] AS param_alpha,
       params['n_estimators'] AS param_n_estimators,
       params['max_depth'] AS param_max_depth, params['learning_rate'] AS param_learning_rate
FROM scored
QUALIFY rank_no <= 10
