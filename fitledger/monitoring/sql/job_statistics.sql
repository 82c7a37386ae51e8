-- Success rate, durations and last run over each job's hundred newest runs.
WITH current_saves AS (
    SELECT * FROM job_history
    QUALIFY row_number() OVER (PARTITION BY job_name, run_key ORDER BY saved_at DESC, save_id DESC) = 1
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY saved_at DESC, save_id DESC) AS recency_no,
           CASE WHEN isfinite(duration_seconds) AND duration_seconds <> 0 THEN duration_seconds END AS seconds
    FROM current_saves
)
SELECT job_name, count(*) AS total_runs, count(*) FILTER (status = 'success') AS successful_runs,
       total_runs - successful_runs AS failed_runs, 100 * successful_runs / total_runs AS success_rate,
       coalesce(avg(seconds), 0) AS average_duration, coalesce(min(seconds), 0) AS min_duration,
       coalesce(max(seconds), 0) AS max_duration,
       arg_min(run_key, recency_no) AS last_run_key, arg_min(status, recency_no) AS last_status
FROM placed
WHERE recency_no <= 100
GROUP BY job_name
