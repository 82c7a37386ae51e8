-- Every run's root and depth, found by walking down from the roots.
WITH RECURSIVE placed AS (
    SELECT run_id, run_id AS root_run_id, 0 AS depth
    FROM runs
    WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT runs.run_id, root_run_id, depth + 1 FROM placed JOIN runs ON parent_run_id = placed.run_id
), trees AS (
    SELECT root_run_id, count(*) AS tree_size,
           first(run_id ORDER BY metrics['r2_score'] DESC, run_id)
               FILTER (status = 'FINISHED' AND isfinite(metrics['r2_score'])) AS best_run_id
    FROM placed JOIN runs USING (run_id)
    GROUP BY root_run_id
)
SELECT run_id, root_run_id, depth, tree_size, best_run_id
FROM runs LEFT JOIN placed USING (run_id) LEFT JOIN trees USING (root_run_id)
