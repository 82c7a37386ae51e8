-- The error of every distinct prediction.
SELECT DISTINCT *, CASE WHEN isfinite(actual) AND isfinite(predicted) THEN actual - predicted END AS error,
       abs(error) AS abs_error,
       CASE WHEN error IS NULL THEN NULL WHEN actual = 0 THEN 'infinity'::DOUBLE
            ELSE 100 * abs(error / actual) END AS pct_error
FROM predictions
