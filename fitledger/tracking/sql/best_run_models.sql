-- Each experiment's best and worst run by R2 and by RMSE.
WITH scores AS (
    SELECT *, 'r2_score' AS metric, metrics['r2_score'] AS value, value AS merit FROM runs
    UNION ALL
    SELECT *, 'rmse', metrics['rmse'], -metrics['rmse'] FROM runs
), ends AS (
    SELECT experiment, metric,
           first(run_id ORDER BY merit DESC, run_id) AS best_run_id, arg_max(value, merit) AS best_value,
           first(run_id ORDER BY merit, run_id) AS worst_run_id, arg_min(value, merit) AS worst_value,
           first(artifact_uri ORDER BY merit DESC, run_id) || '/model' AS model_uri
    FROM scores
    WHERE isfinite(value)
    GROUP BY experiment, metric
)
SELECT *, (SELECT count(*) FROM model_versions WHERE run_id = best_run_id) AS n_versions FROM ends
