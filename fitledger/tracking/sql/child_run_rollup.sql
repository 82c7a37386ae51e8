-- The scores of each parent's direct children.
WITH children AS (
    SELECT parent_run_id AS run_id, runs.run_id AS child_id, status = 'FINISHED' AS finished,
           CASE WHEN finished AND isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2
    FROM runs
    WHERE parent_run_id <> runs.run_id
)
SELECT run_id, experiment, run_name, count(*) AS n_children, count(*) FILTER (finished) AS n_finished,
       avg(r2) AS mean_r2,
       stddev_pop(r2) AS std_r2, first(child_id ORDER BY r2 DESC, child_id) FILTER (r2 IS NOT NULL) AS best_child_id
FROM runs JOIN children USING (run_id)
GROUP BY run_id, experiment, run_name
