-- The runs beyond each experiment's ten best.
WITH scored AS (
    SELECT *, CASE WHEN isfinite(metrics['r2_score']) THEN metrics['r2_score'] END AS r2_score FROM runs
)
SELECT run_id, experiment,
       row_number() OVER (PARTITION BY experiment ORDER BY r2_score DESC NULLS LAST, run_id) AS rank_no, r2_score
FROM scored
QUALIFY rank_no > 10
