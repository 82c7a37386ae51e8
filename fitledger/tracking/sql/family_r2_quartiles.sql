-- Box-plot figures of R2 per model family.
WITH scored AS (
    SELECT coalesce(model_family, 'other') AS model_family, metrics['r2_score'] AS r2
    FROM runs LEFT JOIN model_catalog ON model_type = params['model_type']
    WHERE status = 'FINISHED' AND isfinite(r2)
)
SELECT model_family, count(*) AS n_runs, min(r2) AS min_r2, quantile_cont(r2, 0.25) AS q1,
       quantile_cont(r2, 0.5) AS median_r2,
       quantile_cont(r2, 0.75) AS q3, max(r2) AS max_r2
FROM scored
GROUP BY model_family
