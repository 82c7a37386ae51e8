-- Each rerun's predictions against those of the run before it.
WITH points AS (
    SELECT DISTINCT run_id, tract_id, predicted FROM predictions WHERE isfinite(predicted)
), pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY experiment, run_name ORDER BY start_time, run_id) AS prev_run_id
    FROM runs SEMI JOIN points USING (run_id)
    WHERE run_name IS NOT NULL
    QUALIFY prev_run_id IS NOT NULL
), newer AS (
    SELECT * FROM pairs JOIN points USING (run_id)
), older AS (
    SELECT pairs.*, tract_id, predicted FROM pairs JOIN points ON points.run_id = prev_run_id
)
SELECT run_id, prev_run_id, count(newer.predicted + older.predicted) AS n_common,
       count(*) FILTER (older.predicted IS NULL) AS n_only_new,
       count(*) FILTER (newer.predicted IS NULL) AS n_only_prev,
       max(abs(newer.predicted - older.predicted)) AS max_abs_diff,
       n_only_new = 0 AND n_only_prev = 0 AND max_abs_diff < 1e-6 AS is_reproduced
FROM newer FULL JOIN older USING (run_id, prev_run_id, tract_id)
GROUP BY run_id, prev_run_id
