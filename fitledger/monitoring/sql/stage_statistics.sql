-- Executions, failures and time per job and stage name.
WITH current_saves AS (
    SELECT * FROM job_history
    QUALIFY row_number() OVER (PARTITION BY job_name, run_key ORDER BY saved_at DESC, save_id DESC) = 1
), executions AS (
    SELECT job_name, stage.stage_name, stage.status,
           CASE WHEN isfinite(stage.duration_seconds) THEN stage.duration_seconds END AS seconds
    FROM current_saves, unnest(stages) AS t(stage)
    WHERE stage.stage_name IS NOT NULL
)
SELECT job_name, stage_name, count(*) AS n_executions, count(*) FILTER (status = 'success') AS n_success,
       count(*) FILTER (status = 'failed') AS n_failed, coalesce(sum(seconds), 0) AS total_seconds,
       avg(seconds) AS avg_seconds,
       max(seconds) AS max_seconds,
       total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY job_name), 0) AS time_share
FROM executions
GROUP BY job_name, stage_name
