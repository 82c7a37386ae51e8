"""Standardisation of feature columns. Spark ML's scaler requires a vector and uses the sample standard deviation."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitledger.functions.numbers import expand_sql_template
from fitledger.operators.profile import DataQualityError


class ScalingParams(
    Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fitted scaler with each column's mean and population standard deviation. Constant columns are only centred."""

    means = Param(
        Params._dummy(), "means", "the mean of each input", TypeConverters.toListFloat
    )
    deviations = Param(
        Params._dummy(),
        "deviations",
        "the deviation of each input",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_stats = zip(
            self.getInputCols(),
            self.getOrDefault(self.means),
            self.getOrDefault(self.deviations),
        )
        scaled_cols = (
            expr(
                expand_sql_template(
                    f"({{0}} - double('{mean}')) / double('{stddev or 1.0}')", [name]
                )
            )
            for name, mean, stddev in column_stats
        )
        return dataset.withColumns(dict(zip(self.getOutputCols(), scaled_cols)))


class Standardizer(
    Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits ``ScalingParams`` on ``columns``, which must be finite. Without ``outputs`` they are scaled in place."""

    def __init__(
        self, columns: Sequence[str] = (), outputs: Sequence[str] | None = None
    ):
        super().__init__()
        self._set(inputCols=list(columns), outputCols=list(outputs or columns))

    def _fit(self, dataset: DataFrame) -> ScalingParams:
        # Special-case constant columns: rounding error from merging partial means gives them a tiny non-zero stddev.
        mean_sql = expand_sql_template(
            "if(min({0}) = max({0}), min({0}), avg({0}))", self.getInputCols()
        )
        stddev_sql = expand_sql_template(
            "if(min({0}) = max({0}), 0, stddev_pop({0}))", self.getInputCols()
        )
        n_rows, means, stddevs = dataset.selectExpr(
            "count(*)", f"array({mean_sql})", f"array({stddev_sql})"
        ).first()
        if not n_rows:
            raise DataQualityError("There are no rows to learn a scaling from.")
        return self._copyValues(ScalingParams())._set(means=means, deviations=stddevs)
