"""Prediction errors and regression metrics over the columns ``actual`` and ``predicted``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from fitledger.functions.numbers import all_finite

METRICS = ("r2_score", "rmse", "mae", "mape")
METRIC_COLUMNS = ", ".join(f"{name} double" for name in METRICS)
# Predictions or metrics that differ by less than this are considered equal.
TOLERANCE = 1e-6


def is_scorable() -> Column:
    return all_finite(["actual", "predicted"])


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add ``error`` (actual - predicted), ``abs_error`` and ``pct_error``.

    All three are null unless both values are finite; ``pct_error`` is infinite where the actual value is 0.
    """
    actual = col("actual")
    error = when(is_scorable(), actual - col("predicted"))
    pct_error = when(
        is_scorable(),
        when(actual == 0, math.inf).otherwise(100 * F.abs(error / actual)),
    )
    return predictions.withColumns(
        {"error": error, "abs_error": F.abs(error), "pct_error": pct_error}
    )


def regression_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_skipped``, R2, RMSE, MAE and MAPE (%) per group in one batch or streaming aggregation.

    The total sum of squares comes from ``var_pop``, which merges centred moments and so is numerically stable when the
    values share a large offset. If all actual values are equal, R2 is 1 for a perfect fit and 0 otherwise.
    """
    actual = when(isnotnull("error"), col("actual"))
    mse = avg(col("error") * col("error"))
    mae = avg("abs_error")
    r2_score = when(
        F.min(actual) == F.max(actual), (mae == 0).cast("double")
    ).otherwise(1 - try_divide(mse, var_pop(actual)))
    return (
        with_errors(predictions)
        .groupBy(*group_cols)
        .agg(
            count("error").alias("n_rows"),
            count_if(isnull("error")).alias("n_skipped"),
            r2_score.alias("r2_score"),
            # Keep RMSE >= MAE, which floating-point rounding could violate when all errors are equal.
            greatest(sqrt(mse), mae).alias("rmse"),
            mae.alias("mae"),
            avg("pct_error").alias("mape"),
        )
    )
