-- Run counts and the scores of finished runs per experiment.
WITH scored AS (
    SELECT experiment, status = 'FINISHED' AS finished,
           CASE WHEN finished AND isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2,
           CASE WHEN finished AND isfinite(metrics['rmse']) THEN metrics['rmse'] END AS rmse
    FROM runs
)
SELECT experiment, count(*) AS total_runs, count(*) FILTER (finished) AS finished_runs,
       max(r2) AS best_r2, min(r2) AS worst_r2, avg(r2) AS avg_r2, stddev_samp(r2) AS std_r2,
       min(rmse) AS best_rmse, max(rmse) AS worst_rmse, avg(rmse) AS avg_rmse
FROM scored
GROUP BY experiment
