-- Quality bands and the overfitting flag of finished runs.
WITH scored AS (
    SELECT *, CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score,
           CASE WHEN isfinite(metrics['rmse']) THEN metrics['rmse'] END AS rmse,
           CASE WHEN isfinite(metrics['mae']) THEN metrics['mae'] END AS mae,
           CASE WHEN isfinite(metrics['mape']) THEN metrics['mape'] END AS mape
    FROM runs
    WHERE status = 'FINISHED'
)
SELECT run_id,
       CASE WHEN r2_score > 0.9 THEN 'excellent' WHEN r2_score >= 0.8 THEN 'good' WHEN r2_score >= 0.7 THEN 'acceptable'
            WHEN r2_score IS NOT NULL THEN 'poor' END AS r2_band,
       CASE WHEN rmse < 2.5 THEN 'excellent' WHEN rmse <= 3.5 THEN 'good' WHEN rmse <= 4.5 THEN 'acceptable'
            WHEN rmse IS NOT NULL THEN 'poor' END AS rmse_band,
       CASE WHEN mae < 2 THEN 'excellent' WHEN mae <= 2.5 THEN 'good' WHEN mae <= 3.5 THEN 'acceptable'
            WHEN mae IS NOT NULL THEN 'poor' END AS mae_band,
       CASE WHEN mape < 10 THEN 'excellent' WHEN mape <= 15 THEN 'good' WHEN mape <= 20 THEN 'acceptable'
            WHEN mape IS NOT NULL THEN 'poor' END AS mape_band,
       CASE WHEN isfinite(metrics['train_r2']) AND r2_score IS NOT NULL
            THEN metrics['train_r2'] > 0.95 AND r2_score < 0.8 END AS is_overfit
FROM scored
