-- Events by type, mean successful duration and most frequent error per task.
WITH documents AS (
    SELECT delivery_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM task_events
), fields AS (
    SELECT delivery_id, doc ->> 'event_type' AS event_type,
           event_type IN ('task_started', 'task_success', 'task_failed', 'task_retry') AS is_task,
           CASE WHEN is_task THEN doc -> 'task_context'
                WHEN event_type IN ('dag_started', 'dag_success', 'dag_failed')
                    THEN doc -> 'dag_context' END AS context,
           context ->> 'dag_id' AS dag_id, context ->> 'run_id' AS dag_run_id,
           CASE WHEN is_task THEN context ->> 'task_id' ELSE '' END AS task_id,
           CASE WHEN is_task THEN try_cast(context ->> 'try_number' AS INT) ELSE 0 END AS try_number,
           CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                THEN try_cast(doc ->> 'timestamp' AS TIMESTAMP) END AS event_time,
           try_cast((doc -> '$.task_context.duration')::VARCHAR AS DOUBLE) AS duration_seconds,
           doc ->> '$.error.type' AS error_type
    FROM documents
), valid_events AS (
    SELECT * FROM fields
    WHERE dag_id IS NOT NULL AND dag_run_id IS NOT NULL AND task_id IS NOT NULL AND try_number IS NOT NULL
      AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, dag_run_id, task_id, try_number, event_type, event_time ORDER BY delivery_id) = 1
), top_errors AS (
    SELECT dag_id, task_id, error_type AS top_error
    FROM valid_events
    WHERE event_type IN ('task_failed', 'task_retry') AND error_type IS NOT NULL
    GROUP BY dag_id, task_id, error_type
    QUALIFY row_number() OVER (PARTITION BY dag_id, task_id ORDER BY count(*) DESC, error_type) = 1
)
SELECT dag_id, task_id,
       count(*) FILTER (event_type = 'task_started') AS n_started,
       count(*) FILTER (event_type = 'task_success') AS n_success,
       count(*) FILTER (event_type = 'task_failed') AS n_failed,
       count(*) FILTER (event_type = 'task_retry') AS n_retry,
       avg(duration_seconds) FILTER (event_type = 'task_success') AS avg_success_seconds, top_error
FROM valid_events LEFT JOIN top_errors USING (dag_id, task_id)
WHERE is_task
GROUP BY ALL
