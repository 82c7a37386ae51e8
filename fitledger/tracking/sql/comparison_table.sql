-- All finished runs by R2, with each experiment's best values flagged.
WITH scored AS (
    SELECT *, CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score,
           CASE WHEN isfinite(metrics['rmse']) THEN metrics['rmse'] END AS rmse,
           CASE WHEN isfinite(metrics['mae']) THEN metrics['mae'] END AS mae,
           CASE WHEN isfinite(metrics['mape']) THEN metrics['mape'] END AS mape
    FROM runs
    WHERE status = 'FINISHED'
)
SELECT run_id, experiment,
       row_number() OVER (PARTITION BY experiment ORDER BY r2_score DESC NULLS LAST, run_id) AS rank_no,
       r2_score, rmse, mae, mape,
       (r2_score = max(r2_score) OVER (PARTITION BY experiment)) IS true AS is_best_r2,
       (rmse = min(rmse) OVER (PARTITION BY experiment)) IS true AS is_best_rmse,
       (mae = min(mae) OVER (PARTITION BY experiment)) IS true AS is_best_mae
FROM scored
