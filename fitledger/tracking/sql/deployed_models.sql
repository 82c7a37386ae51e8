-- The highest version of each model in Staging and in Production, with its run's model location and R2.
SELECT model_name, stage, count(*) OVER deployed AS n_versions, version_no, run_id,
       artifact_uri || '/model' AS model_uri,
       CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score
FROM model_versions LEFT JOIN runs USING (run_id)
WHERE stage IN ('Staging', 'Production')
WINDOW deployed AS (PARTITION BY model_name, stage)
QUALIFY version_no = max(version_no) OVER deployed
