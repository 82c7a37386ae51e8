-- Five consecutive folds of the usable rows.
SELECT tract_id, row_number() OVER (ORDER BY tract_id) AS row_no, (ntile(5) OVER (ORDER BY tract_id) - 1)::INT AS fold
FROM tracts
WHERE isfinite(crim + zn + indus + chas + nox + rm + age + dis + rad + tax + ptratio + b + lstat + medv)
