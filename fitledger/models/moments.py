"""Means and covariances: the sufficient statistics for fitting least-squares models."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, count, expr

from fitledger.functions.numbers import expand_sql_template

ORIGIN_ROWS = 101


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the features followed by the target."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> Self:
        values = np.column_stack([x, y])
        shifted = values - values[0]
        return cls(
            len(values), values[0] + shifted.mean(axis=0), np.cov(shifted.T, bias=True)
        )

    def __add__(self, other: Self) -> Self:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        pooled_cov = (1 - weight) * self.covariance + weight * other.covariance
        return type(self)(
            self.n + other.n,
            self.mean + weight * delta,
            pooled_cov + weight * (1 - weight) * np.outer(delta, delta),
        )

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.abs(np.diag(self.covariance)))

    @property
    def feature_scale(self) -> np.ndarray:
        """The divisor for each centred feature: its standard deviation, or 1 if it is constant."""
        return np.where(self.deviation[:-1] > 0, self.deviation[:-1], 1.0)

    def standardize(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean[:-1]) / self.feature_scale


def moments_by(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute per-group moments in a single aggregation. Intended for a small number of groups, such as folds.

    Values are shifted to an origin within the data before their products are summed, so a large mean causes no loss of
    precision. This is cheaper than ``covar_pop``, which divides for every row. Each row of the covariance matrix is
    aggregated as its own group, which keeps the aggregate narrow enough for whole-stage code generation.
    """
    if not (sample_rows := df.select(*columns).head(ORIGIN_ROWS)):
        return {}
    origin = np.median(np.array(sample_rows, float), axis=0)
    offset_cols = [f"_offset_{j}" for j in range(len(columns))]
    shifted_df = df.selectExpr(
        *group_cols,
        f"array({expand_sql_template('double({0})', columns)}) AS _values",
        *(
            expand_sql_template(f"{{0}} - double('{shift}') AS {offset_col}", [name])
            for name, shift, offset_col in zip(columns, origin, offset_cols)
        ),
    )
    matrix_df = (
        shifted_df.selectExpr(
            "*", f"posexplode(array({', '.join(offset_cols)})) AS (_place, _offset)"
        )
        .groupBy(*group_cols, "_place")
        .agg(
            count("*").alias("n"),
            avg("_offset").alias("offset"),
            expr("min(_values[_place])").alias("lowest"),
            expr("max(_values[_place])").alias("highest"),
            expr(
                f"array({expand_sql_template('sum(_offset * {0})', offset_cols)})"
            ).alias("products"),
        )
    )
    rows_by_group = defaultdict(list)
    for row in sorted(matrix_df.collect(), key=lambda row: row["_place"]):
        rows_by_group[row[: len(group_cols)]].append(row)
    return {
        group: _assemble_moments(matrix_rows, origin)
        for group, matrix_rows in rows_by_group.items()
    }


def _assemble_moments(matrix_rows: list[Row], origin: np.ndarray) -> Moments:
    """Build moments from aggregated rows. Constant columns get an exact mean and zero variance, with no rounding error."""
    mean_offset, min_values, max_values, product_sums = (
        np.array([row[name] for row in matrix_rows])
        for name in ("offset", "lowest", "highest", "products")
    )
    n = matrix_rows[0].n
    has_variance = min_values < max_values
    covariance = (product_sums + product_sums.T) / (2 * n) - np.outer(
        mean_offset, mean_offset
    )
    return Moments(
        n,
        np.where(has_variance, origin + mean_offset, min_values),
        covariance * np.outer(has_variance, has_variance),
    )
