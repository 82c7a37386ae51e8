-- The newest run of each name within its experiment.
SELECT experiment, run_name, count(*) OVER (PARTITION BY experiment, run_name) AS n_runs, run_id, status, start_time,
       CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score
FROM runs
WHERE run_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY start_time DESC, run_id) = 1
