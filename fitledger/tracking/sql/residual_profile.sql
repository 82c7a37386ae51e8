-- Each run's residuals in bands of predicted value.
WITH errors AS (
    SELECT DISTINCT *, actual - predicted AS error FROM predictions WHERE isfinite(actual) AND isfinite(predicted)
)
SELECT run_id, 5 * floor(predicted / 5) AS band_start, count(*) AS n_rows, avg(predicted) AS mean_predicted,
       avg(actual) AS mean_actual, min(error) AS min_residual, max(error) AS max_residual,
       sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY ALL
