-- Every number in the metric documents and step files.
WITH members AS (
    SELECT report_id, member.key AS metric, member.type, member.value
    FROM report_files, json_each(CASE WHEN json_valid(body) AND ltrim(body) LIKE '{%' THEN body END) AS member
    WHERE kind = 'metrics'
    QUALIFY row_number() OVER (PARTITION BY report_id, member.key ORDER BY member.id DESC) = 1
), lines AS (
    SELECT report_id, line_no, string_split(line, chr(9)) AS cells,
           first_value(cells) OVER (PARTITION BY report_id ORDER BY line_no) AS header
    FROM report_files, unnest(string_split(replace(body, chr(13), ''), chr(10))) WITH ORDINALITY AS split(line, line_no)
    WHERE kind = 'steps'
)
SELECT report_id, 0 AS line_no, metric, NULL::BIGINT AS step, value::DOUBLE AS metric_value
FROM members
WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
UNION ALL
SELECT report_id, line_no::INT, header[2], cells[1]::BIGINT, cells[2]::DOUBLE
FROM lines
WHERE len(header) = 2 AND header[1] = 'step' AND header[2] <> '' AND len(cells) = 2
  AND regexp_full_match(cells[1], '\d+') AND regexp_full_match(cells[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
