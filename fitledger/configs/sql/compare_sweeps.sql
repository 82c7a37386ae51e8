-- How often each experiment's configurations were submitted before 15 April 2025, and how often since.
WITH counted AS (
    SELECT min(config_id) AS first_config_id, experiment,
           count(*) FILTER (submitted_at < TIMESTAMP '2025-04-15') AS a,
           count(*) FILTER (submitted_at >= TIMESTAMP '2025-04-15') AS b
    FROM configs
    GROUP BY experiment, list_sort(coalesce(map_entries(model_cfg), [])),
             list_sort(coalesce(map_entries(data_cfg), [])), list_sort(coalesce(map_entries(training_cfg), []))
)
SELECT first_config_id, experiment, least(a, b) AS n_both, a - n_both AS n_only_a, b - n_both AS n_only_b,
       bool_and(a = b) OVER (PARTITION BY experiment) AS sweeps_equal
FROM counted
