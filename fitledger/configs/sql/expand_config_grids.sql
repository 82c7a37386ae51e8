-- Every combination of override values, built up one axis at a time.
WITH RECURSIVE written AS (
    SELECT config_id, place, split_part(text, '=', 1) AS setting,
           string_split(text[strpos(text, '=') + 1:], ',') AS options
    FROM configs, unnest(overrides) WITH ORDINALITY AS t(text, place)
    WHERE strpos(text, '=') > 1
    QUALIFY place = max(place) OVER (PARTITION BY config_id, setting)
), axes AS (
    SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY place) AS axis_no FROM written
), choices AS (
    SELECT config_id, axis_no, len(options) AS size, digit - 1 AS digit, setting || '=' || option AS choice
    FROM axes, unnest(options) WITH ORDINALITY AS t(option, digit)
), jobs AS (
    SELECT config_id, 0::BIGINT AS axis_no, 0::BIGINT AS job_no, NULL::VARCHAR AS assignment FROM configs
    UNION ALL
    SELECT jobs.config_id, choices.axis_no, job_no * size + digit, concat_ws(' ', assignment, choice)
    FROM jobs JOIN choices ON choices.config_id = jobs.config_id AND choices.axis_no = jobs.axis_no + 1
)
SELECT config_id, job_no, coalesce(assignment, '') AS assignment,
       count(*) OVER (PARTITION BY config_id, axis_no) AS n_jobs
FROM jobs
QUALIFY axis_no = max(axis_no) OVER (PARTITION BY config_id)
