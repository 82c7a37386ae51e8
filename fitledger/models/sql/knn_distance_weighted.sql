-- Each test row's ten nearest training rows, by brute force, weighted by closeness.
WITH usable AS (
    SELECT *, CASE WHEN ('0x' || md5(tract_id || ':42')[:8])::BIGINT % 1000 < 200 THEN 'test' ELSE 'train' END AS split
    FROM tracts
    WHERE isfinite(crim + zn + indus + chas + nox + rm + age + dis + rad + tax + ptratio + b + lstat + medv)
), neighbors AS (
    SELECT asking.tract_id, asking.medv AS actual, near.tract_id AS neighbor_id, near.medv AS target, sqrt(
        (asking.crim - near.crim) ** 2 + (asking.zn - near.zn) ** 2 + (asking.indus - near.indus) ** 2
        + (asking.chas - near.chas) ** 2 + (asking.nox - near.nox) ** 2 + (asking.rm - near.rm) ** 2
        + (asking.age - near.age) ** 2 + (asking.dis - near.dis) ** 2 + (asking.rad - near.rad) ** 2
        + (asking.tax - near.tax) ** 2 + (asking.ptratio - near.ptratio) ** 2 + (asking.b - near.b) ** 2
        + (asking.lstat - near.lstat) ** 2
    ) AS distance,
    row_number() OVER (PARTITION BY asking.tract_id ORDER BY distance, neighbor_id) AS place
    FROM usable asking JOIN usable near ON asking.split = 'test' AND near.split = 'train'
)
SELECT tract_id, actual,
       coalesce(avg(target) FILTER (distance = 0), sum(target / distance) / sum(1 / distance)) AS predicted,
       (count(*) FILTER (distance = 0))::INT AS n_identical
FROM neighbors
WHERE place <= 10
GROUP BY tract_id, actual
