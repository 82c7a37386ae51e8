-- The figures in the report on each results summary.
WITH lines AS (
    SELECT report_id, line_no, [
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS cells
    FROM report_files, unnest(string_split(replace(body, chr(13), ''), chr(10))) WITH ORDINALITY AS split(line, line_no)
    WHERE kind = 'results' AND line <> ''
), headed AS (
    SELECT *, first_value(cells) OVER file AS header, row_number() OVER file AS place
    FROM lines
    WINDOW file AS (PARTITION BY report_id ORDER BY line_no)
), picked AS (
    SELECT report_id, line_no, [
        cells[coalesce(list_position(header, names[1]), list_position(header, names[2]))]
        FOR names IN [
            ['model', 'run_name'], ['test_r2', 'r2_score'], ['test_rmse', 'rmse'],
            ['test_mae', 'mae'], ['test_mape', 'mape'], ['training_time', 'train_time']
        ]
    ] AS texts,
    [CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN text::DOUBLE END
         FOR text IN texts] AS numbers
    FROM headed
    WHERE place > 1 AND len(cells) = len(header)
), results AS (
    SELECT report_id, line_no::INT AS line_no, nullif(texts[1], '') AS run_name, numbers[2] AS r2_score,
           numbers[3] AS rmse, numbers[4] AS mae, numbers[5] AS mape, numbers[6] AS train_time
    FROM picked
)
SELECT report_id, count(*) AS total_runs,
       first(run_name ORDER BY r2_score DESC, line_no) FILTER (r2_score IS NOT NULL) AS best_model,
       max(r2_score) AS best_r2,
       first(run_name ORDER BY r2_score, line_no) FILTER (r2_score IS NOT NULL) AS worst_model,
       min(r2_score) AS worst_r2,
       best_r2 - worst_r2 AS r2_spread, avg(r2_score) AS avg_r2, stddev_samp(r2_score) AS std_r2,
       avg(rmse) AS avg_rmse, avg(mae) AS avg_mae
FROM results
GROUP BY report_id
