"""Base classes for fitted models: input signatures, scoring as a Spark ML transformer, and persistable state."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, when

from fitledger.functions.numbers import all_finite
from fitledger.models.blocks import to_list_array, to_matrix
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import ColumnRoles, Dataset
from fitledger.session import distribute_package


class SignatureError(ValueError):
    """Raised when ``column`` is missing from the scoring input or its type differs from the training schema."""

    def __init__(self, column: str, expected: str, actual: str | None):
        super().__init__(
            f"The model needs {column} as {expected}, but it is {actual or 'missing'}."
        )
        self.column = column


@dataclass(frozen=True)
class Signature:
    """The columns a model was trained on, and its input data types by column name."""

    columns: ColumnRoles
    inputs: dict[str, str]

    @classmethod
    def of(cls, train: Dataset) -> Self:
        dtypes = dict(train.rows.dtypes)
        return cls(
            train.columns, {name: dtypes[name] for name in train.columns.features}
        )

    def check(self, df: DataFrame) -> None:
        """Validate the input schema by column name, ignoring column order and extra columns."""
        dtypes = dict(df.dtypes)
        for name, expected in self.inputs.items():
            if dtypes.get(name) != expected:
                raise SignatureError(name, expected, dtypes.get(name))


class RegressionModel(Model):
    """A fitted model. ``transform`` adds a ``predicted`` column, which is null for rows with a non-finite feature.

    ``predictor`` is a dataclass of scalars and bounded-size arrays. State that grows with the training data is stored
    in the ``table`` DataFrame.
    """

    predictor_type: ClassVar[type | None] = None
    # Whether the whole model can be broadcast. Otherwise, rows are scored by joining with its table.
    is_broadcast = True

    def __init__(
        self,
        spec: ModelSpec,
        signature: Signature,
        predictor: Any = None,
        table: DataFrame | None = None,
    ):
        super().__init__()
        self.spec = spec
        self.signature = signature
        self.columns = signature.columns
        self.predictor = predictor
        self.table = table

    def remote_predictor(self) -> Callable[[], Any]:
        """Return a function that retrieves the broadcast predictor inside a task."""
        broadcast = self._shared
        return lambda: broadcast.value

    def release(self) -> None:
        """Destroy the model's broadcast variable. Previously scored DataFrames can no longer be recomputed."""
        if broadcast := vars(self).pop("_shared", None):
            broadcast.destroy()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.signature.check(dataset)
        return self._with_predictions(dataset)

    def _with_predictions(self, df: DataFrame) -> DataFrame:
        return df.withColumn("predicted", self._in_python("predict", "double"))

    def _to_broadcast(self) -> Any:
        return self.predictor

    @cached_property
    def _shared(self) -> Broadcast:
        spark = SparkSession.active()
        distribute_package(spark)
        return spark.sparkContext.broadcast(self._to_broadcast())

    def _in_python(self, method_name: str, return_type: str) -> Column:
        """Call a method of the broadcast predictor on Arrow batches of feature vectors."""
        get_predictor = self.remote_predictor()

        @arrow_udf(return_type)
        def score(vectors: pa.Array) -> pa.Array:
            result = getattr(get_predictor(), method_name)(
                np.nan_to_num(to_matrix(vectors), posinf=0.0, neginf=0.0)
            )
            return to_list_array(result) if result.ndim == 2 else pa.array(result)

        return self._if_usable(score(self.columns.vector()))

    def _if_usable(self, value: Column) -> Column:
        return when(all_finite(self.columns.features), value)


class ChainModel(PipelineModel):
    """A fitted pipeline whose final stage is a catalog model. It is stored, released and scored like that model."""

    @property
    def spec(self) -> ModelSpec:
        return self.stages[-1].model_spec()

    @property
    def columns(self) -> ColumnRoles:
        return self.stages[-1].raw_columns()
