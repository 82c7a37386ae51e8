-- Missing cells and spread of every value column.
WITH cells AS (
    SELECT *, CASE WHEN isfinite(cell) THEN cell END AS finite
    FROM tracts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (tract_id))))
)
SELECT column_name, column_name = 'medv' AS is_target, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL OR isnan(cell)) AS n_missing, count(*) FILTER (isinf(cell)) AS n_infinite,
       (sum(n_missing) OVER ())::BIGINT AS total_missing, avg(finite) AS mean_value, stddev_samp(finite) AS std_value,
       min(finite) AS min_value, max(finite) AS max_value
FROM cells
GROUP BY column_name
