-- Whether each save is kept, replaced or expired.
WITH current_saves AS (
    SELECT * FROM job_history
    QUALIFY row_number() OVER (PARTITION BY job_name, run_key ORDER BY saved_at DESC, save_id DESC) = 1
), places AS (
    SELECT save_id, row_number() OVER (PARTITION BY job_name ORDER BY saved_at DESC, save_id DESC) AS recency_no
    FROM current_saves
)
SELECT save_id, job_name, run_key,
       CASE WHEN recency_no IS NULL THEN 'replaced' WHEN recency_no <= 100 THEN 'kept' ELSE 'expired' END AS outcome,
       recency_no
FROM job_history LEFT JOIN places USING (save_id)
