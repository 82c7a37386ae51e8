-- The fourteen-token lines of the plain files as numbers.
WITH lines AS (
    SELECT file_id, line_no, regexp_extract_all(line, '[^ \t\r]+') AS tokens
    FROM source_files, unnest(string_split(coalesce(body, ''), chr(10))) WITH ORDINALITY AS split(line, line_no)
    WHERE layout = 'plain'
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(token, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN token::DOUBLE END
         FOR token IN tokens] AS v
    FROM lines
    WHERE len(tokens) = 14
)
SELECT file_id, line_no::INT AS line_no,
       v[1] AS crim, v[2] AS zn, v[3] AS indus, v[4] AS chas, v[5] AS nox, v[6] AS rm, v[7] AS age,
       v[8] AS dis, v[9] AS rad, v[10] AS tax, v[11] AS ptratio, v[12] AS b, v[13] AS lstat, v[14] AS medv
FROM typed
