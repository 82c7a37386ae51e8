-- Stages after replaying each model's accepted requests one by one.
WITH RECURSIVE accepted AS (
    SELECT model_name, version_no AS named, stage AS wanted,
           stage IN ('Staging', 'Production') AND archive_existing IS NOT false AS archives,
           row_number() OVER (PARTITION BY model_name ORDER BY requested_at, request_id) AS turn
    FROM (SELECT DISTINCT * FROM stage_requests) SEMI JOIN model_versions USING (model_name, version_no)
    WHERE stage IN ('None', 'Staging', 'Production', 'Archived')
), replay AS (
    SELECT model_name, version_no, stage AS old_stage, stage AS new_stage, 0::BIGINT AS n_applied, 0::BIGINT AS turn
    FROM model_versions
    UNION ALL
    SELECT replay.model_name, version_no, old_stage,
           CASE WHEN named = version_no THEN wanted WHEN archives AND new_stage = wanted THEN 'Archived'
                ELSE new_stage END,
           n_applied + (named = version_no)::INT, accepted.turn
    FROM replay JOIN accepted ON accepted.model_name = replay.model_name AND accepted.turn = replay.turn + 1
)
SELECT * EXCLUDE (turn) FROM replay QUALIFY turn = max(turn) OVER (PARTITION BY model_name)
