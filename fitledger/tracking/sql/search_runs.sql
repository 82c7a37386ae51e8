-- Each experiment's ten best recent development forests.
WITH scored AS (
    SELECT *, CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score,
           CASE WHEN isfinite(metrics['rmse']) THEN metrics['rmse'] END AS rmse
    FROM runs
)
SELECT run_id, experiment,
       (row_number() OVER (PARTITION BY experiment ORDER BY r2_score DESC NULLS LAST, run_id))::INT AS rank_no,
       run_name, start_time, r2_score, rmse
FROM scored
WHERE status = 'FINISHED' AND r2_score > 0.8 AND rmse < 3.5 AND params['model_type'] = 'random_forest'
  AND tags['environment'] = 'development' AND start_time > (SELECT max(start_time) FROM runs) - INTERVAL 30 DAYS
QUALIFY rank_no <= 10
