-- Errors per model family, road access class and river frontage.
WITH errors AS (
    SELECT DISTINCT *, actual - predicted AS error FROM predictions WHERE isfinite(actual) AND isfinite(predicted)
)
SELECT coalesce(model_family, 'other') AS model_family, rad, chas, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs,
       avg(error) AS mean_error, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors JOIN tracts USING (tract_id) JOIN runs USING (run_id)
LEFT JOIN model_catalog ON model_type = params['model_type']
WHERE isfinite(rad) AND isfinite(chas)
GROUP BY ALL
