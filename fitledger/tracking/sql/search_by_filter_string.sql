-- The runs that pass each of six filters, ranked within their experiment.
WITH scored AS (
    SELECT *, CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score,
           CASE WHEN isfinite(metrics['rmse']) THEN metrics['rmse'] END AS rmse,
           CASE WHEN isfinite(metrics['mape']) THEN metrics['mape'] END AS mape
    FROM runs
), found AS (
    SELECT 1 AS search_no, * FROM scored WHERE r2_score > 0.8 AND rmse < 3.5
    UNION ALL SELECT 2, * FROM scored WHERE params['n_estimators'] >= '100'
    UNION ALL SELECT 3, * FROM scored WHERE tags['environment'] <> 'development' AND status = 'FINISHED'
    UNION ALL SELECT 4, * FROM scored WHERE epoch_us(start_time) // 1000 > 1747699200000 AND mape <= 20
    UNION ALL SELECT 5, * FROM scored WHERE run_name = 'ridge_alpha=1.0'
    UNION ALL SELECT 6, * FROM scored WHERE tags['note'] <> 'a AND b'
)
SELECT search_no, run_id, experiment, r2_score,
       row_number() OVER (PARTITION BY search_no, experiment ORDER BY r2_score DESC NULLS LAST, run_id) AS rank_no
FROM found
