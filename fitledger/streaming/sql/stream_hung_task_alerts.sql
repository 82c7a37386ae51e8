-- The task attempts that had not ended an hour after their start.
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
), attempts AS (
    SELECT dag_id, dag_run_id, task_id, try_number,
           min(event_time) FILTER (event_type = 'task_started') AS started_at,
           max(event_time) FILTER (event_type <> 'task_started') AS ended_at,
           first(event_type[6:] ORDER BY event_time DESC, event_type) FILTER (event_type <> 'task_started') AS ending
    FROM valid_events
    WHERE is_task
    GROUP BY ALL
)
SELECT dag_id, dag_run_id, task_id, try_number, started_at, started_at + INTERVAL 1 HOUR AS deadline, ended_at,
       CASE WHEN ended_at IS NULL THEN 'open' ELSE 'resolved' END AS alert_state,
       coalesce(ending, 'timeout') AS outcome, date_diff('microsecond', deadline, ended_at) / 1e6 AS overdue_seconds
FROM attempts
WHERE coalesce(ended_at, (SELECT max(event_time) FROM valid_events WHERE is_task)) > deadline
