"""Model persistence, keyed by name or by training parameters and data.

A saved model is a directory containing ``model.json`` (settings and signature), ``predictor.npz`` (fitted arrays) and,
for forest and nearest-neighbour models, a Parquet ``table``. None of these is executable, so loading cannot run code.
Pipelines use Spark ML's persistence format, which records class names, with a model directory in the last stage.
"""

import hashlib
import json
import logging
from io import BytesIO
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitledger.models.base import ChainModel, RegressionModel, Signature
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import ColumnRoles, SplitConfig, split_table
from fitledger.models.fitting import MODEL_CLASSES, evaluate, fit
from fitledger.operators.metrics import METRICS
from fitledger.operators.profile import content_hash
from fitledger.sources import files
from fitledger.sources.stored import Revisions

logger = logging.getLogger(__name__)


def save_model(
    spark: SparkSession, model: RegressionModel | PipelineModel, path: str
) -> None:
    """Write a model to ``path``, which must not already contain one."""
    if isinstance(model, PipelineModel):
        return model.write().session(spark).save(path)
    metadata = {
        "model_type": model.spec.model_type,
        "params": model.spec.params,
        "overrides": [name for name, _ in model.spec.overrides],
        "key": model.columns.key,
        "target": model.columns.target,
        "inputs": model.signature.inputs,
        "outputs": {"predicted": "double"},
    }
    if model.predictor is not None:
        buffer = BytesIO()
        np.savez(buffer, **vars(model.predictor))
        files.write_bytes(spark, f"{path}/predictor.npz", buffer.getvalue())
    if model.table is not None:
        model.table.write.parquet(f"{path}/table")
        metadata["table"] = {
            "schema": model.table.schema.jsonValue(),
            "bytes": files.size(spark, f"{path}/table"),
        }
    files.write_json(spark, f"{path}/model.json", metadata)


def load_model(spark: SparkSession, path: str) -> RegressionModel | ChainModel:
    if files.exists(spark, f"{path}/stages"):
        return ChainModel(PipelineModel.read().session(spark).load(path).stages)
    metadata = files.read_json(spark, f"{path}/model.json")
    overrides = {name: metadata["params"][name] for name in metadata["overrides"]}
    spec = ModelSpec.of(metadata["model_type"], **overrides)
    columns = ColumnRoles(
        metadata["key"], tuple(metadata["inputs"]), metadata["target"]
    )
    model_class = MODEL_CLASSES[spec.model_type]
    predictor = None
    table = None
    if model_class.predictor_type is not None:
        with np.load(
            BytesIO(files.read_bytes(spark, f"{path}/predictor.npz"))
        ) as arrays:
            fields = {
                name: values if values.ndim else values.item()
                for name, values in arrays.items()
            }
        predictor = model_class.predictor_type(**fields)
    if "table" in metadata:
        # Check the size to detect missing part files, which would silently change the predictions.
        if files.size(spark, f"{path}/table") != metadata["table"]["bytes"]:
            raise OSError(f"The table of the model at {path} is not as it was written.")
        table = spark.read.schema(
            StructType.fromJson(metadata["table"]["schema"])
        ).parquet(f"{path}/table")
    return model_class(spec, Signature(columns, metadata["inputs"]), predictor, table)


class ModelStore:
    """Stores models by name in a directory. An existing model is replaced only after the new one is fully written."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save(
        self, name: str, model: RegressionModel | PipelineModel, **documents: Any
    ) -> str:
        """Save a model, with each of ``documents`` as a JSON sidecar file, and return the model's path."""
        with self._revisions(name).create() as revision_path:
            save_model(self.spark, model, f"{revision_path}/model")
            for title, document in documents.items():
                files.write_json(self.spark, f"{revision_path}/{title}.json", document)
        return files.qualify_path(self.spark, f"{revision_path}/model")

    def load(self, name: str) -> RegressionModel | ChainModel:
        return load_model(self.spark, f"{self._entry(name)}/model")

    def document(self, name: str, title: str) -> Any:
        return files.read_json(self.spark, f"{self._entry(name)}/{title}.json")

    def names(self) -> list[str]:
        return [unquote(name) for name in files.list_names(self.spark, self.folder)]

    def load_all(self) -> tuple[dict[str, RegressionModel], dict[str, str]]:
        """Return all loadable models and the error messages for those that failed, both keyed by name."""
        models, failures = {}, {}
        for name in self.names():
            try:
                models[name] = self.load(name)
            except Exception as error:
                logger.warning("Skipping the model %s: %s", name, error)
                failures[name] = f"{type(error).__name__}: {error}"
        return models, failures

    def _revisions(self, name: str) -> Revisions:
        return Revisions(self.spark, f"{self.folder}/{quote(name, safe='=')}")

    def _entry(self, name: str) -> str:
        if not (complete_revisions := self._revisions(name).complete()):
            raise FileNotFoundError(
                f"There is no model named '{name}' in {self.folder}."
            )
        return complete_revisions[-1]


class CachedFit(NamedTuple):
    """Result of ``fit_or_load``. ``source`` is 'cached' or 'trained'; ``metrics`` is the output of ``evaluate``."""

    model: RegressionModel
    metrics: dict[str, Any]
    cache_key: str
    source: str


def fit_or_load(
    store: ModelStore,
    spec: ModelSpec,
    table: DataFrame,
    rule: SplitConfig = SplitConfig(),
) -> CachedFit:
    """Load the cached model for the same parameters, split and data content, or train and evaluate a new one.

    A partially written or unreadable entry is treated as a cache miss and replaced.
    """
    data_hash = content_hash(rule.columns.usable(table))
    settings = {
        "model_type": spec.model_type,
        "params": spec.params,
        "split": vars(rule),
    }
    settings_hash = hashlib.sha256(
        json.dumps(settings, sort_keys=True).encode()
    ).hexdigest()[:32]
    cache_key = f"{spec.model_type}_{settings_hash}_{data_hash}"
    try:
        cached = store.document(cache_key, "metadata")["metrics"]
        metrics = cached | {
            name: float(cached[name]) for name in METRICS if cached[name] is not None
        }
        return CachedFit(store.load(cache_key), metrics, cache_key, "cached")
    except Exception as error:
        logger.info("Training, because the cache has no usable entry: %s", error)
    with split_table(table, rule) as split:
        model = fit(spec, split.train)
        metrics = evaluate(model, split.test)
    store.save(
        cache_key,
        model,
        metadata=settings | {"data_hash": data_hash, "metrics": metrics},
    )
    return CachedFit(model, metrics, cache_key, "trained")
