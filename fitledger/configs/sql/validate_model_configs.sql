-- The model settings of each configuration that break their rule.
WITH typed AS (
    SELECT config_id, model_cfg, coalesce(model_cfg['name'], 'random_forest') AS model_type FROM configs
), rules AS (
    SELECT model_type, unnest(param_rules, max_depth := 2) FROM model_catalog
), given AS (
    SELECT *, model_cfg[param] AS value,
           CASE WHEN (kind = 'int' AND regexp_full_match(value, '[+-]?\d+'))
                  OR (kind = 'float' AND regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN value::DOUBLE END AS number
    FROM typed JOIN rules USING (model_type)
    WHERE map_contains(model_cfg, param)
), broken AS (
    SELECT config_id, string_agg(DISTINCT param, ',' ORDER BY param) AS keys
    FROM given
    WHERE CASE WHEN value IS NULL THEN NOT null_ok
               WHEN list_contains(allowed, value) THEN false
               ELSE number IS NULL OR number < low OR (number = low AND low_open) OR number > high END
    GROUP BY config_id
)
SELECT config_id, model_type, model_family IS NOT NULL AND keys IS NULL AS is_valid,
       CASE WHEN model_family IS NULL THEN 'name' ELSE coalesce(keys, '') END AS violations
FROM typed LEFT JOIN model_catalog USING (model_type) LEFT JOIN broken USING (config_id)
