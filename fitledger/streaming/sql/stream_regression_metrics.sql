-- R2, RMSE, MAE and MAPE per run once all predictions have arrived.
WITH errors AS (
    SELECT DISTINCT *, actual - predicted AS error FROM predictions WHERE isfinite(actual) AND isfinite(predicted)
), scores AS (
    SELECT run_id, count(*) AS n_rows,
           CASE WHEN min(actual) = max(actual) THEN (max(abs(error)) = 0)::DOUBLE
                ELSE 1 - avg(error * error) / var_pop(actual) END AS r2_score,
           sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
           CASE WHEN bool_or(actual = 0) THEN 'infinity'::DOUBLE
                ELSE avg(100 * abs(error / nullif(actual, 0))) END AS mape
    FROM errors
    GROUP BY run_id
)
SELECT * FROM scores
