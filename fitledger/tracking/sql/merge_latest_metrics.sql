-- Every run's metrics with the latest logged points merged in.
WITH latest AS (
    SELECT run_id, metric, coalesce(step, 0) AS last_step, metric_value AS logged
    FROM metric_points SEMI JOIN runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric
        ORDER BY last_step DESC, logged_at DESC, logged DESC NULLS LAST) = 1
), reported AS (
    SELECT run_id, entry.key AS metric, entry.value FROM runs, unnest(map_entries(metrics)) AS t(entry)
)
SELECT run_id, metric, CASE WHEN last_step IS NULL THEN value ELSE logged END AS metric_value, last_step AS step,
       CASE WHEN last_step IS NULL THEN 'kept' WHEN reported.metric IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM reported FULL JOIN latest USING (run_id, metric)
