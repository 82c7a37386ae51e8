-- Each plain file's profile and the first quality rule that it breaks.
WITH lines AS (
    SELECT file_id, line_no, regexp_extract_all(line, '[^ \t\r]+') AS tokens
    FROM source_files, unnest(string_split(coalesce(body, ''), chr(10))) WITH ORDINALITY AS split(line, line_no)
    WHERE layout = 'plain'
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN token::DOUBLE END
         FOR token IN tokens] AS v
    FROM lines
)
SELECT file_id, count(*) FILTER (len(v) > 0) AS n_samples, greatest(max(len(v)) - 1, 0)::INT AS n_features,
       (n_samples * max(len(v)) - sum(list_count(v)))::BIGINT AS missing_values,
       avg(v[14]) AS target_mean, stddev_samp(v[14]) AS target_std,
       CASE WHEN n_samples = 0 THEN 'empty' WHEN missing_values > 0 THEN 'missing_values'
            WHEN n_features <> 13 THEN 'feature_count' END AS failed_rule,
       failed_rule IS NULL AS passed
FROM typed
GROUP BY file_id
