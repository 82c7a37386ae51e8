-- The parameters and metrics in which each finished rerun differs from the run before it.
WITH pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY experiment, run_name ORDER BY start_time, run_id) AS prev_run_id
    FROM runs
    WHERE status = 'FINISHED' AND run_name IS NOT NULL
    QUALIFY prev_run_id IS NOT NULL
), entries AS (
    SELECT run_id, 'params' AS section, item.key AS entry, item.value AS param, NULL::DOUBLE AS metric
    FROM runs, unnest(map_entries(params)) AS t(item)
    UNION ALL
    SELECT run_id, 'metrics', item.key, NULL, item.value
    FROM runs, unnest(map_entries(metrics)) AS t(item)
    WHERE isfinite(item.value)
), newer AS (
    SELECT * FROM pairs JOIN entries USING (run_id)
), older AS (
    SELECT pairs.*, section, entry, param, metric FROM pairs JOIN entries ON entries.run_id = prev_run_id
)
SELECT run_id, section, entry, prev_run_id, older.param AS old_param, newer.param AS new_param,
       older.metric AS old_metric, newer.metric AS new_metric
FROM newer FULL JOIN older USING (run_id, prev_run_id, section, entry)
WHERE old_param IS DISTINCT FROM new_param
   OR coalesce(abs(new_metric - old_metric) >= 1e-6, old_metric IS DISTINCT FROM new_metric)
