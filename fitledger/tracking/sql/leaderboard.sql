-- Each experiment's five best finished runs and their rank among all.
WITH scored AS (
    SELECT *, metrics['r2_score'] AS r2_score FROM runs WHERE status = 'FINISHED' AND isfinite(r2_score)
)
SELECT run_id, experiment,
       (row_number() OVER (PARTITION BY experiment ORDER BY r2_score DESC NULLS LAST, run_id))::INT AS rank_no,
       row_number() OVER (ORDER BY r2_score DESC, run_id) AS overall_rank, run_name, r2_score,
       CASE WHEN isfinite(metrics['rmse']) THEN metrics['rmse'] END AS rmse,
       CASE WHEN isfinite(metrics['mae']) THEN metrics['mae'] END AS mae
FROM scored
QUALIFY rank_no <= 5
