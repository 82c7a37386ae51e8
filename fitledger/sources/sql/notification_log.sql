-- The three kinds of notification as one flat log.
WITH documents AS (
    SELECT report_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
           doc ->> 'notification_type' AS notification_type,
           notification_type <> 'experiment_summary' AS of_pipeline,
           CASE WHEN of_pipeline THEN '$.pipeline.name' ELSE '$.experiment.name' END AS subject_path,
           CASE WHEN of_pipeline THEN '$.pipeline.duration_seconds'
                ELSE '$.experiment.duration_seconds' END AS duration_path,
           CASE WHEN of_pipeline THEN '$.best_model' ELSE '$.best_model.name' END AS model_path,
           CASE WHEN of_pipeline THEN '$.metrics.r2_score' ELSE '$.best_model.r2_score' END AS score_path,
           CASE WHEN of_pipeline THEN '$.pipeline.run_id' END AS run_path,
           CASE WHEN of_pipeline THEN '$.pipeline.failed_stage' END AS stage_path,
           CASE WHEN of_pipeline THEN '$.error.type' END AS error_path
    FROM report_files
    WHERE kind = 'notification'
)
SELECT report_id, notification_type,
       CASE WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(doc ->> 'timestamp' AS TIMESTAMP) END AS sent_at,
       CASE WHEN json_type(doc, subject_path) = 'VARCHAR' THEN doc ->> subject_path END AS subject,
       CASE WHEN json_type(doc, run_path) = 'VARCHAR' THEN doc ->> run_path END AS run_key,
       try_cast((doc -> duration_path)::VARCHAR AS DOUBLE) AS duration_seconds,
       CASE WHEN json_type(doc, stage_path) = 'VARCHAR' THEN doc ->> stage_path END AS failed_stage,
       CASE WHEN json_type(doc, error_path) = 'VARCHAR' THEN doc ->> error_path END AS error_type,
       CASE WHEN json_type(doc, model_path) = 'VARCHAR' THEN doc ->> model_path END AS best_model,
       try_cast((doc -> score_path)::VARCHAR AS DOUBLE) AS r2_score
FROM documents
WHERE notification_type IN ('pipeline_complete', 'pipeline_error', 'experiment_summary')
