"""Spark ML pipeline stages for the catalog's models, supporting vector input, tuning with ``CrossValidator`` and
persistence in a ``PipelineModel``.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, raise_error, struct, when

from fitledger.functions.numbers import all_finite
from fitledger.functions.text import once
from fitledger.models.base import ChainModel, RegressionModel
from fitledger.models.catalog import CATALOG, ModelSpec, format_param_value
from fitledger.models.data import ColumnRoles, Dataset, require_rows
from fitledger.models.fitting import fit
from fitledger.models.store import load_model, save_model
from fitledger.operators.ranking import add_row_numbers
from fitledger.operators.scaling import Standardizer
from fitledger.session import run_concurrently
from fitledger.sources.schemas import FEATURES, KEY_COLUMN, TARGET

MODEL_PARAMS = sorted({name for entry in CATALOG.values() for name in entry.params})

ParamMaps = Sequence[Mapping[Param, Any]]


class RegressorParams(HasInputCols, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Shared params. Features come from the vector or array ``featuresCol`` if set, otherwise from ``inputCols``.

    If both are set, ``inputCols`` are the raw numeric columns the vector was built from, and must also be finite. Every
    catalog hyperparameter is exposed as a ``Param`` of the same name, such as ``alpha`` or ``max_depth``.
    """

    modelType = Param(
        Params._dummy(), "modelType", "a model of the catalog", TypeConverters.toString
    )
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "a unique whole number per training row",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            inputCols=list(FEATURES),
            labelCol=TARGET,
            predictionCol="predicted",
            keyCol=KEY_COLUMN,
        )

    def model_spec(self) -> ModelSpec:
        overrides = {
            name: self.getOrDefault(name) for name in MODEL_PARAMS if self.isSet(name)
        }
        return ModelSpec.of(self.getOrDefault(self.modelType), **overrides)

    def raw_columns(self) -> ColumnRoles:
        return ColumnRoles(
            self.getOrDefault(self.keyCol),
            tuple(self.getInputCols()),
            self.getLabelCol(),
        )

    def _with_features(
        self, df: DataFrame, size: int | None = None
    ) -> tuple[DataFrame, tuple[str, ...]]:
        """Return ``df`` with one column per feature, and the column names. A vector size mismatch raises an error."""
        if not self.isSet(self.featuresCol):
            return df, tuple(self.getInputCols())
        field = df.schema[self.getFeaturesCol()]
        vector, is_valid = col(field.name), isnotnull(field.name)
        if self.isSet(self.inputCols):
            is_valid &= all_finite(self.getInputCols())
        values = (
            vector_to_array(vector)
            if isinstance(field.dataType, VectorUDT)
            else vector.cast("array<double>")
        )
        size = size or field.metadata.get("ml_attr", {}).get("num_attrs")
        size = size or require_rows(
            sum(row[0] for row in df.filter(is_valid).select(F.size(values)).head(1))
        )
        validated = when(F.size(values) == size, values).otherwise(
            raise_error(f"Vectors must have {size} entries.")
        )
        names = tuple(f"_feature_{i}" for i in range(size))
        array_df = df.withColumn("_vector", once(when(is_valid, validated)))
        return (
            array_df.selectExpr(
                "*", *(f"_vector[{i}] AS {name}" for i, name in enumerate(names))
            ),
            names,
        )


for _name in MODEL_PARAMS:
    setattr(
        RegressorParams,
        _name,
        Param(Params._dummy(), _name, "as in the catalog of models"),
    )


class Regressor(
    Estimator, RegressorParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that wraps any catalog model as a ``Pipeline`` stage. Training skips rows with non-finite values.

    If the key column is missing, rows are numbered in value order, so the model is independent of partitioning.
    """

    def __init__(
        self,
        spec: ModelSpec | None = None,
        columns: ColumnRoles | None = None,
        **params: Any,
    ):
        super().__init__()
        if spec is not None:
            self._set(modelType=spec.model_type, **dict(spec.overrides))
        if columns is not None:
            self._set(
                keyCol=columns.key,
                inputCols=list(columns.features),
                labelCol=columns.target,
            )
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: ParamMaps
    ) -> Iterator[tuple[int, "RegressorModel"]]:
        """Fit one model per param map, sharing passes over the data between models that read the same columns."""
        estimators = list(map(self.copy, paramMaps))
        indices_by_columns = defaultdict(list)
        fitted = []
        for index, estimator in enumerate(estimators):
            vector_key = estimator.isSet("featuresCol") and (
                estimator.getFeaturesCol(),
                estimator.isSet("inputCols"),
            )
            indices_by_columns[estimator.raw_columns(), vector_key].append(index)
        for indices in indices_by_columns.values():
            specs = [estimators[index].model_spec() for index in indices]
            with estimators[indices[0]]._training_rows(dataset) as train:
                models = run_concurrently(
                    train.spark, lambda spec: fit(spec, train, specs), specs
                )
            fitted += [
                (i, estimators[i]._copyValues(RegressorModel(model)))
                for i, model in zip(indices, models)
            ]
        return iter(fitted)

    def _fit(self, dataset: DataFrame) -> "RegressorModel":
        return next(self.fitMultiple(dataset, [{}]))[1]

    def _training_rows(self, dataset: DataFrame) -> Dataset:
        df, features = self._with_features(dataset)
        columns = self.raw_columns()._replace(features=features)
        if columns.key not in df.columns:
            df = add_row_numbers(
                df.select(*columns.values), [], columns.values, columns.key
            )
        return Dataset(columns.usable(df), columns)


class RegressorModel(
    Model, RegressorParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``predictionCol``, null unless all features are finite. Column metadata holds the ``params`` overrides."""

    def __init__(self, model: RegressionModel | None = None):
        super().__init__()
        self.model = model

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        packed_df = dataset.select("*", struct("*").alias("_row"))
        df, features = self._with_features(packed_df, len(self.model.columns.features))
        metadata = {
            "params": {
                name: format_param_value(value)
                for name, value in self.model.spec.overrides
            }
        }
        passthrough = (
            col("_row")[name].alias(name)
            for name in dataset.columns
            if name != self.getPredictionCol()
        )
        scored_df = self.model.transform(df.select("_row", *features))
        return scored_df.select(
            *passthrough,
            col("predicted").alias(self.getPredictionCol(), metadata=metadata),
        )


class Chain(Pipeline):
    """A pipeline ending in a ``Regressor``. If a param grid only tunes that stage, upstream stages are fitted once."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: ParamMaps
    ) -> Iterator[tuple[int, ChainModel]]:
        *upstream_stages, regressor = self.getStages()
        if any(
            param.parent != regressor.uid for params in paramMaps for param in params
        ):
            return super().fitMultiple(dataset, paramMaps)
        preprocessor = Pipeline(stages=upstream_stages).fit(dataset)
        fitted = regressor.fitMultiple(preprocessor.transform(dataset), paramMaps)
        return iter(
            [
                (index, ChainModel([*preprocessor.stages, model]))
                for index, model in fitted
            ]
        )

    def _fit(self, dataset: DataFrame) -> ChainModel:
        return ChainModel(super()._fit(dataset).stages)


def preprocessing_chain(
    spec: ModelSpec,
    columns: ColumnRoles = ColumnRoles(),
    categorical: Sequence[str] = (),
) -> Chain:
    """Build a pipeline that one-hot encodes the ``categorical`` features, standardises the rest and fits a model.

    Each category seen during training gets an unscaled indicator. Unseen categories are encoded as all zeros.
    """
    if unknown := set(categorical) - set(columns.features):
        raise ValueError(
            f"Only features can be categorical, not {', '.join(sorted(unknown))}."
        )
    numeric = [name for name in columns.features if name not in categorical]
    scaled = [f"{name}_scaled" for name in numeric]
    indexed, encoded = (
        [f"{name}_{suffix}" for name in categorical]
        for suffix in ("index", "indicators")
    )
    # Unseen categories get the last index, which the encoder drops.
    encoding_stages = (
        StringIndexer(
            inputCols=categorical,
            outputCols=indexed,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
    )
    stages = [
        *(encoding_stages if categorical else ()),
        Standardizer(numeric, scaled),
        VectorAssembler(
            inputCols=scaled + encoded, outputCol="features", handleInvalid="keep"
        ),
        Regressor(spec, columns, featuresCol="features"),
    ]
    return Chain(stages=stages)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.model, f"{path}/model")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> RegressorModel:
        stage = super().load(path)
        stage.model = load_model(self.sparkSession, f"{path}/model")
        return stage
