-- Each registered model's highest version.
SELECT model_name, count(*) OVER model AS n_versions, min(created_at) OVER model AS first_created_at,
       version_no AS latest_version, stage AS latest_stage, run_id AS latest_run_id,
       CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score
FROM model_versions LEFT JOIN runs USING (run_id)
WINDOW model AS (PARTITION BY model_name)
QUALIFY version_no = max(version_no) OVER model
