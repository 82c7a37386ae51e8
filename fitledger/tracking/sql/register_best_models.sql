-- The registry with each experiment's best run added as a new version.
SELECT model_name, version_no, stage, run_id, false AS is_new FROM model_versions
UNION ALL
SELECT experiment, coalesce((SELECT max(version_no) FROM model_versions WHERE model_name = experiment), 0) + 1, 'None',
       first(run_id ORDER BY metrics['r2_score'] DESC, run_id), true
FROM runs
WHERE isfinite(metrics['r2_score'])
GROUP BY experiment
