-- What each experiment's summary notification says.
WITH scored AS (
    SELECT *, CASE WHEN status = 'FINISHED' AND isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2
    FROM runs
)
SELECT experiment, count(*) AS total, count(*) FILTER (status = 'FINISHED') AS successful,
       count(*) FILTER (status = 'FAILED') AS failed, 100 * successful / total AS success_rate,
       first(run_id ORDER BY r2 DESC, run_id) FILTER (r2 IS NOT NULL) AS best_run_id, max(r2) AS best_r2,
       coalesce(list(run_id ORDER BY r2 DESC, run_id) FILTER (r2 IS NOT NULL), [])[:5] AS top_run_ids,
       CASE WHEN best_r2 > 0.8 THEN 'SUCCESS' ELSE 'WARNING' END AS alert
FROM scored
GROUP BY experiment
