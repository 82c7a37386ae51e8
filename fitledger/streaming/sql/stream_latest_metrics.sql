-- The latest point and the range of finite values per run and metric.
SELECT run_id, metric, coalesce(metric_points.step, 0) AS step, logged_at, metric_value,
       min(metric_value) FILTER (isfinite(metric_value)) OVER series AS min_value,
       max(metric_value) FILTER (isfinite(metric_value)) OVER series AS max_value
FROM metric_points
WINDOW series AS (PARTITION BY run_id, metric)
QUALIFY row_number() OVER (series
    ORDER BY coalesce(metric_points.step, 0) DESC, logged_at DESC, metric_value DESC NULLS LAST) = 1
