"""Tests common to all model types: edge-case training data, persistence, caching, and cross-validation."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql.functions import col

from fitledger.models import queries, store
from fitledger.models.base import SignatureError
from fitledger.models.blocks import Block
from fitledger.models.catalog import CATALOG, ModelSpec, catalog_frame
from fitledger.models.data import ColumnRoles, Dataset, SplitConfig, split_table
from fitledger.models.fitting import evaluate, fit
from fitledger.models.stages import Regressor
from fitledger.models.store import ModelStore, fit_or_load
from fitledger.models.verification import check_store
from fitledger.operators.profile import DataQualityError
from fitledger.operators.scaling import Standardizer
from fitledger.session import run_concurrently
from fitledger.sources.schemas import load
from tests.support import (
    index_by_key,
    brute_force_tree_predict,
    fit_all,
    brute_force_knn_predict,
    predict,
    r2,
    fit_ridge_coefficients,
)

RIDGE = ModelSpec.of("ridge")


def quick(model_type):
    return ModelSpec.of(
        model_type,
        **({"n_estimators": 4} if "n_estimators" in CATALOG[model_type].params else {}),
    )


@pytest.fixture(scope="module")
def tracts(spark, small_dir):
    return load(spark, small_dir, "tracts")


@pytest.fixture(scope="module")
def split(tracts):
    with split_table(tracts) as data_split:
        yield data_split


def test_builtin_catalog_matches_catalog_table(spark, small_dir):
    assert index_by_key(catalog_frame(spark), "model_type") == index_by_key(
        load(spark, small_dir, "model_catalog"), "model_type"
    )


@pytest.mark.parametrize(
    ("model_type", "params"),
    [
        ("forest", {}),
        ("ridge", {"depth": 1}),
        ("svr", {"kernel": "RBF"}),
        ("ridge", {"alpha": None}),
        ("knn", {"weights": 1}),
    ],
)
def test_model_spec_rejects_invalid_types_params_and_values(model_type, params):
    with pytest.raises(ValueError):
        ModelSpec.of(model_type, **params)


@pytest.mark.parametrize(
    ("n_rows", "varies", "target"),
    [(1, 1, 21.3), (40, 1, 21.3), (40, 1, 0.0), (400, 0, -7.7)],
)
def test_every_model_predicts_a_constant_target(spark, n_rows, varies, target):
    x = np.random.default_rng(1).random((n_rows, 3)) * varies
    models = fit_all(
        spark,
        list(map(quick, CATALOG)),
        Block(np.arange(n_rows), x, np.full(n_rows, target)),
    )
    predictions = run_concurrently(
        spark,
        lambda model: list(predict(spark, model, np.ones((2, 3)))),
        models.values(),
    )
    assert dict(zip(CATALOG, predictions)) == dict.fromkeys(CATALOG, [target, target])


@pytest.mark.parametrize("model_type", CATALOG)
def test_fit_raises_on_empty_training_set(tracts, model_type):
    with pytest.raises(DataQualityError, match="no training rows"):
        fit(quick(model_type), Dataset(tracts.limit(0)))


def test_evaluate_returns_null_metrics_for_empty_test_set(split, tracts):
    scores = evaluate(
        fit(quick("random_forest"), split.train), Dataset(tracts.filter("tract_id < 0"))
    )
    assert scores == {
        "test_size": 0,
        "r2_score": None,
        "rmse": None,
        "mae": None,
        "mape": None,
    }


def test_predictions_match_after_save_and_load(spark, split, tracts, tmp_path):
    models = dict(
        zip(
            CATALOG,
            run_concurrently(
                spark, lambda name: fit(quick(name), split.train), CATALOG
            ),
        )
    )
    run_concurrently(
        spark,
        lambda name: ModelStore(spark, str(tmp_path)).save(name, models[name]),
        CATALOG,
    )
    (tmp_path / "stray").write_text("not a model")
    report = index_by_key(
        check_store(ModelStore(spark, str(tmp_path)), models, tracts), "model_name"
    )
    assert report.pop("stray")["status"] == "failed" and report.keys() == CATALOG.keys()
    n_scorable = ColumnRoles(target="tract_id").usable(tracts).count()
    for row in report.values():
        assert (row["status"], row["n_scored"], row["n_different"]) == (
            "loaded",
            n_scorable,
            0,
        )


def test_store_overwrites_on_save_and_raises_on_unknown_name(spark, split, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    for spec in (RIDGE, ModelSpec.of("decision_tree", max_depth=2)):
        model_store.save("../a name/with [odd] parts", model := fit(spec, split.train))
    assert [
        evaluate(model_store.load(name), split.test) for name in model_store.names()
    ] == [evaluate(model, split.test)]
    with pytest.raises(FileNotFoundError, match="no model named 'other'"):
        model_store.load("other")


def test_signature_is_validated_before_scoring(split, tracts):
    model = fit(RIDGE, split.train)
    for invalid_df, column in (
        (tracts.drop("rm"), "rm"),
        (tracts.withColumn("tax", col("tax").cast("string")), "tax"),
    ):
        with pytest.raises(SignatureError) as exc_info:
            model.transform(invalid_df)
        assert exc_info.value.column == column


def test_models_work_as_spark_ml_pipeline_stages(tracts):
    columns = ColumnRoles(features=("rm", "log_lstat"))
    df = ColumnRoles().usable(tracts)
    stages = [
        SQLTransformer(statement="SELECT *, ln(lstat) AS log_lstat FROM __THIS__"),
        Standardizer(columns.features),
        Regressor(RIDGE, columns),
    ]
    assert Pipeline(stages=stages).fit(df).transform(df).corr("medv", "predicted") > 0.7


def test_r2_matches_equivalent_spark_ml_models(spark, medium_dir):
    assembler = VectorAssembler(inputCols=ColumnRoles().features, outputCol="features")
    forest = RandomForestRegressor(
        labelCol="medv", numTrees=20, maxDepth=7, featureSubsetStrategy="all", seed=1
    )
    cases = [
        (ModelSpec.of("linear_regression"), LinearRegression(labelCol="medv"), 1e-9),
        (ModelSpec.of("random_forest", n_estimators=20, max_depth=7), forest, 0.015),
    ]
    with split_table(load(spark, medium_dir, "tracts")) as data_split:
        for spec, estimator, tolerance in cases:
            scored_df = (
                Pipeline(stages=[assembler, estimator])
                .fit(data_split.train.rows)
                .transform(data_split.test.rows)
            )
            expected = RegressionEvaluator(labelCol="medv", metricName="r2").evaluate(
                scored_df
            )
            assert evaluate(fit(spec, data_split.train), data_split.test)[
                "r2_score"
            ] == pytest.approx(expected, abs=tolerance)


def test_cache_hits_only_for_same_config_and_data(spark, tracts, tmp_path, monkeypatch):
    def fit_with_cache(
        spec=quick("random_forest"), table=tracts, split_config=SplitConfig()
    ):
        return fit_or_load(ModelStore(spark, str(tmp_path)), spec, table, split_config)

    first = fit_with_cache()
    with monkeypatch.context() as patch:
        patch.delattr(store, "fit")
        second = fit_with_cache(table=tracts.repartition(3))
    assert (first.source, second.source) == ("trained", "cached") and second[
        1:3
    ] == first[1:3]
    cache_misses = [
        fit_with_cache(RIDGE),
        fit_with_cache(table=tracts.filter("tract_id > 5")),
        fit_with_cache(split_config=SplitConfig(seed=1)),
    ]
    assert {result.source for result in cache_misses} == {"trained"}

    next(Path(tmp_path, first.cache_key).glob("*/model/table/*.parquet")).write_bytes(
        b""
    )
    assert [fit_with_cache().source for _ in range(2)] == ["trained", "cached"]
    metadata = json.loads(
        next(Path(tmp_path, first.cache_key).glob("*/model/model.json")).read_text()
    )
    assert metadata["inputs"]["rm"] == metadata["outputs"]["predicted"] == "double"


def brute_force_predict(spec, train, x):
    params = spec.params
    if spec.model_type == "random_forest":
        return brute_force_tree_predict(train.x, train.y, params["max_depth"], asked=x)
    if spec.model_type == "knn":
        return brute_force_knn_predict(
            train, x, params["n_neighbors"], params["weights"]
        )
    if spec.model_type == "ridge":
        return np.column_stack([x, np.ones(len(x))]) @ fit_ridge_coefficients(
            train, params["alpha"]
        )
    predictions = np.full(len(train.y) + len(x), train.y.mean())
    n_train = len(train.y)
    for _ in range(params["n_estimators"]):
        predictions += 0.1 * brute_force_tree_predict(
            train.x, train.y - predictions[:n_train], 2, asked=np.vstack([train.x, x])
        )
    return predictions[n_train:]
