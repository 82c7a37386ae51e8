-- Each job's ten newest runs with their stage counts and first failure.
WITH current_saves AS (
    SELECT * FROM job_history
    QUALIFY row_number() OVER (PARTITION BY job_name, run_key ORDER BY saved_at DESC, save_id DESC) = 1
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY saved_at DESC, save_id DESC) AS recency_no,
           [stage FOR stage IN stages IF stage.status = 'failed'][1] AS failure
    FROM current_saves
)
SELECT job_name, run_key, recency_no::INT AS recency_no, status, duration_seconds,
       coalesce(len([1 FOR stage IN stages IF stage IS NOT NULL]), 0)::INT AS stages_total,
       coalesce(len([1 FOR stage IN stages IF stage.status = 'success']), 0)::INT AS stages_ok,
       coalesce(list_sum([stage.duration_seconds
            FOR stage IN stages IF isfinite(stage.duration_seconds)]), 0) AS stage_seconds,
       failure.stage_name AS failed_stage, failure.error_message AS error_message
FROM placed
WHERE recency_no <= 10
