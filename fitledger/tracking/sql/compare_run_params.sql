WITH best AS (
    SELECT run_id, experiment, params,
        row_number() OVER (
            PARTITION BY experiment
            ORDER BY if(isfinite(metrics['r2_score']), metrics['r2_score'], NULL) DESC NULLS LAST, run_id
        ) AS rank_no
    FROM runs
    QUALIFY rank_no <= 10
), logged AS (
    SELECT DISTINCT experiment, entry.key AS param
    FROM best, unnest(map_entries(params)) AS entries(entry)
    WHERE entry.value IS NOT NULL
)
SELECT run_id, param, experiment, rank_no, params[param] AS param_value,
    count(DISTINCT [params[param]]) OVER (PARTITION BY experiment, param) > 1 AS varies
FROM best JOIN logged USING (experiment)
