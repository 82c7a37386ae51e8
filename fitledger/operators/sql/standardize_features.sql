-- Features scaled by the mean and population deviation of the training rows.
WITH marked AS (
    SELECT *, CASE WHEN ('0x' || md5(tract_id || ':42')[:8])::BIGINT % 1000 < 200 THEN 'test' ELSE 'train' END AS split
    FROM tracts
    WHERE isfinite(crim + zn + indus + chas + nox + rm + age + dis + rad + tax + ptratio + b + lstat + medv)
)
SELECT tract_id, split,
       (COLUMNS(* EXCLUDE (tract_id, split, medv))
            - avg(COLUMNS(* EXCLUDE (tract_id, split, medv))) FILTER (split = 'train') OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (tract_id, split, medv))) FILTER (split = 'train') OVER (), 0), 1)
FROM marked
WHERE EXISTS (FROM marked WHERE split = 'train')
