-- Family, description, duration and throughput of every run.
SELECT run_id, params['model_type'] AS model_type, coalesce(model_family, 'other') AS model_family, description,
       date_diff('microsecond', start_time, end_time) / 1e6 AS duration_seconds,
       CASE WHEN (regexp_full_match(params['test_size'], '\d+')
                  AND isfinite(metrics['inference_time_seconds'])) IS NOT true THEN NULL
            WHEN metrics['inference_time_seconds'] <= 0 THEN 0
            ELSE params['test_size']::DOUBLE / metrics['inference_time_seconds'] END AS predictions_per_second
FROM runs LEFT JOIN model_catalog ON model_catalog.model_type = params['model_type']
