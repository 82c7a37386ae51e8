"""Test models as Spark ML pipeline stages against NumPy reference implementations."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors

from fitledger.models.blocks import Block
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import ColumnRoles, SplitConfig
from fitledger.models.stages import Regressor
from fitledger.operators.scaling import Standardizer
from fitledger.plans.chains import tune_chain
from fitledger.plans.selection import score_with_best
from fitledger.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from tests.support import (
    predict_linear,
    make_dataset,
    brute_force_tree_predict,
    split_into_folds,
    is_test_row,
    predict,
    r2,
    fit_ridge_coefficients,
)

COLUMNS = ColumnRoles("id", ("x0", "x1", "x2"), "y")


@pytest.fixture(scope="module")
def rows():
    """Return rows with a categorical, a numeric and a constant feature.

    One category appears only in the first fold, and the numeric feature's variance increases with the key.
    """
    rng, ids = np.random.default_rng(8), np.arange(90)
    x = np.column_stack(
        [
            np.where(ids < 6, 9, rng.integers(0, 3, 90)),
            rng.normal(size=90) * (1 + ids),
            np.ones(90),
        ]
    )
    return Block(ids, x, 3 * (x[:, 0] == 1) + x[:, 1] / 40 + 2 * rng.normal(size=90))


def reference_pipeline_predict(train, x, alpha):
    def preprocess(raw):
        std = train.x[:, 1:].std(axis=0)
        scaled = (raw[:, 1:] - train.x[:, 1:].mean(axis=0)) / np.where(std > 0, std, 1)
        return np.hstack([scaled, raw[:, :1] == np.unique(train.x[:, 0])])

    return predict_linear(
        fit_ridge_coefficients(train._replace(x=preprocess(train.x)), alpha),
        preprocess(x),
    )


def test_pipeline_is_cross_validated_and_reloaded_as_one_model(spark, rows, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    df = make_dataset(spark, rows).rows
    alphas = (0.01, 3.0, 300.0)
    tuned = tune_chain(
        workspace, df, "ridge", {"alpha": alphas}, ["x0"], 3, SplitConfig(COLUMNS)
    )

    train = rows.take(~np.array(list(map(is_test_row, rows.ids))))
    scores = {
        (str(alpha), fold): r2(
            validation.y, reference_pipeline_predict(fold_train, validation.x, alpha)
        )
        for alpha in alphas
        for fold, (fold_train, validation) in enumerate(split_into_folds(train, 3))
    }
    stored = workspace.table("fold_scores").read().collect()
    assert {
        (row.params["alpha"], row.fold): row.r2_score for row in stored
    } == pytest.approx(scores, abs=1e-9)
    means = np.reshape(list(scores.values()), (3, 3)).mean(axis=1)
    assert (tuned.model.spec.params["alpha"], tuned.cv_r2_mean) == (
        alphas[means.argmax()],
        pytest.approx(means.max()),
    )

    x_new = np.array([[1, 5, 1], [77, 5, 4], [np.nan, 5, 1], [1, np.inf, 1]])
    expected = [
        *reference_pipeline_predict(train, x_new[:2], alphas[means.argmax()]),
        np.nan,
        np.nan,
    ]
    assert predict(spark, PipelineModel.load(tuned.path), x_new) == pytest.approx(
        expected, abs=1e-9, nan_ok=True
    )
    assert (
        score_with_best(
            workspace.runs, DEFAULT_EXPERIMENT, df.drop("y"), f"{tmp_path}/scores"
        ).count()
        == 90
    )


def test_fewer_training_rows_than_folds_raises(spark, rows, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    df = make_dataset(spark, rows.take(slice(4))).rows
    with pytest.raises(ValueError, match="empty"):
        tune_chain(workspace, df, "ridge", {"alpha": [1.0]}, rule=SplitConfig(COLUMNS))
    assert workspace.runs.read().first().status == "FAILED"


def test_pipeline_round_trips_before_and_after_fitting(spark, rows, tmp_path):
    discretized = rows._replace(x=np.rint(rows.x / [1, 30, 1]))
    tree = Regressor(
        ModelSpec.of("decision_tree", max_depth=None, min_samples_leaf=9), COLUMNS
    )
    Pipeline(stages=[Standardizer(COLUMNS.features), tree]).save(f"{tmp_path}/recipe")
    Pipeline.load(f"{tmp_path}/recipe").fit(make_dataset(spark, discretized).rows).save(
        f"{tmp_path}/model"
    )
    expected = brute_force_tree_predict(discretized.x, discretized.y, 90, min_leaf=9)
    assert predict(
        spark, PipelineModel.load(f"{tmp_path}/model"), discretized.x
    ) == pytest.approx(expected, abs=1e-7)


def test_regressor_accepts_dense_sparse_and_null_vectors_without_key_column(
    spark, rows
):
    sparse = [
        Vectors.sparse(3, {index: value for index, value in enumerate(x) if value})
        for x in rows.x[:40]
    ]
    vectors = [*sparse, *map(Vectors.dense, rows.x[40:]), None]
    df = spark.createDataFrame(
        zip(vectors, [*rows.y.tolist(), 1.0]), ["v", "predicted"]
    ).coalesce(1)
    regressor = Regressor(
        modelType="ridge", featuresCol="v", labelCol="predicted", predictionCol="guess"
    )
    for model_index, model in regressor.fitMultiple(
        df, [{regressor.alpha: alpha} for alpha in (1, 100)]
    ):
        *scored, null_row = model.transform(df).collect()
        assert [row.guess for row in scored] == pytest.approx(
            predict_linear(fit_ridge_coefficients(rows, 100**model_index), rows.x)
        )
        assert null_row == (None, 1.0, None)
    with pytest.raises(Exception, match="must have 3 entries"):
        model.transform(spark.sql("SELECT array(1d, 2d) AS v")).collect()
