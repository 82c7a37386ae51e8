-- The data and training settings that break their rule.
WITH settings AS (
    SELECT config_id, 'data.' || entry.key AS setting, entry.value
    FROM configs, unnest(map_entries(data_cfg)) AS t(entry)
    UNION ALL
    SELECT config_id, 'training.' || entry.key AS setting, entry.value
    FROM configs, unnest(map_entries(training_cfg)) AS t(entry)
)
SELECT config_id, setting, value AS given_value
FROM settings
WHERE CASE
    WHEN setting = 'data.raw_path' THEN value LIKE '%.csv' OR value LIKE '%.parquet' OR value LIKE '%.json'
    WHEN setting IN ('data.test_size', 'training.test_size')
        THEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND try_cast(value AS DOUBLE) BETWEEN 0.05 AND 0.5
    WHEN setting IN ('data.random_state', 'training.random_state')
        THEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS DOUBLE) >= 0
    WHEN setting = 'training.cv_folds'
        THEN regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS DOUBLE) BETWEEN 2 AND 20
    ELSE true
END IS NOT true
