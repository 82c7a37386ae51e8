-- The side of every usable row.
SELECT tract_id,
       CASE WHEN ('0x' || md5(tract_id || ':42')[:8])::BIGINT % 1000 < 200 THEN 'test' ELSE 'train' END AS split, medv
FROM tracts
WHERE isfinite(crim + zn + indus + chas + nox + rm + age + dis + rad + tax + ptratio + b + lstat + medv)
