import math
from contextlib import contextmanager
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
import pytest

from fitledger import limits
from fitledger.models import blocks, boosting, forests, queries, trees
from fitledger.models.blocks import Block, TrainingSubset
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import ColumnRoles, Dataset
from fitledger.models.fitted import ForestModel
from fitledger.models.fitting import Job, fit, group_related_jobs
from fitledger.models.lookahead import Lookahead
from fitledger.models.summaries import Buckets, ExactSums, quantiles
from fitledger.sources.schemas import FEATURES
from tests.support import (
    predict_linear,
    force_large_data_plans,
    make_dataset,
    brute_force_tree_predict,
    fit_all,
    brute_force_knn_predict,
    predict,
    r2,
    fit_ridge_coefficients,
    settings,
    split_in_memory,
)


@pytest.fixture(scope="module")
def sides(medium_dir):
    return split_in_memory(medium_dir)


@pytest.fixture(scope="module")
def least_squares_r2(sides):
    return r2(sides[1].y, predict_linear(fit_ridge_coefficients(sides[0]), sides[1].x))


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().sort_by("tract_id").to_pandas()


@contextmanager
def finely_partitioned(spark, block_rows, rows_per_task):
    """Force many blocks, multi-stage merges, and several distributed tree levels with multiple passes each."""
    with pytest.MonkeyPatch.context() as patch, force_large_data_plans(
        spark, rows_per_task
    ):
        patch.setattr(blocks, "BLOCK_ROWS", (block_rows, block_rows))
        patch.setattr(blocks, "FAN_IN", 3)
        patch.setattr(trees, "HISTOGRAM_BYTES_PER_PASS", 30_000)
        patch.setattr(forests, "TREES_AT_ONCE", 2)
        yield


@pytest.fixture(scope="module")
def coarse_rows():
    """Return rows with low-cardinality features so that binning is lossless."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 12, (600, 3)).astype(float)
    return Block(
        np.arange(600), x, x[:, 0] * (x[:, 1] > 4) + x[:, 2] / 2 + rng.random(600)
    )


LOSSES = {
    "squared_error": lambda y: y.var() * len(y),
    "poisson": lambda y: (y * np.log(y / y.mean())).sum(),
}
SINGLE_TREE_SPECS = [
    ModelSpec.of(
        "decision_tree",
        max_depth=4,
        criterion=criterion,
        min_samples_split=min_split,
        min_samples_leaf=min_leaf,
    )
    for criterion, (min_split, min_leaf) in product(LOSSES, [(2, 1), (60, 1), (2, 25)])
]
FIVE_STAGE_BOOSTING_SPEC = ModelSpec.of(
    "gradient_boosting", n_estimators=5, max_depth=2
)


@pytest.fixture(scope="module")
def coarse_models(spark, coarse_rows):
    with finely_partitioned(spark, block_rows=200, rows_per_task=200):
        return fit_all(
            spark, [*SINGLE_TREE_SPECS, FIVE_STAGE_BOOSTING_SPEC], coarse_rows
        )


@pytest.mark.parametrize("spec", SINGLE_TREE_SPECS, ids=lambda spec: spec.run_name)
def test_decision_tree_matches_brute_force(spark, coarse_rows, coarse_models, spec):
    min_samples = spec.params["min_samples_split"], spec.params["min_samples_leaf"]
    expected = brute_force_tree_predict(
        coarse_rows.x,
        coarse_rows.y,
        4,
        LOSSES[spec.params["criterion"]],
        np.mean,
        *min_samples,
    )
    assert predict(spark, coarse_models[spec], coarse_rows.x) == pytest.approx(
        expected, abs=1e-9
    )


def test_absolute_error_criterion_matches_brute_force_on_low_cardinality_target(
    spark, coarse_rows
):
    rows = coarse_rows._replace(y=np.rint(coarse_rows.y))
    expected = brute_force_tree_predict(
        rows.x, rows.y, 2, lambda y: np.abs(y - np.median(y)).sum(), np.median
    )
    (model,) = fit_all(
        spark,
        [ModelSpec.of("decision_tree", max_depth=2, criterion="absolute_error")],
        rows,
    ).values()
    assert (
        np.abs(rows.y - predict(spark, model, rows.x)).sum()
        == np.abs(rows.y - expected).sum()
    )


def test_absolute_error_criterion_is_exact_with_enough_target_bins(spark, coarse_rows):
    x, y = coarse_rows.x, coarse_rows.y
    expected = brute_force_tree_predict(
        x, y, 2, lambda y: np.abs(y - np.median(y)).sum(), np.median
    )
    spec = ModelSpec.of("decision_tree", max_depth=2, criterion="absolute_error")
    models = fit_all(
        spark, [spec, spec.with_params(target_bins=len(y))], coarse_rows
    ).values()
    binned_loss, exact_loss = (
        np.abs(y - predict(spark, model, x)).sum() for model in models
    )
    assert (
        binned_loss > exact_loss == pytest.approx(np.abs(y - expected).sum(), abs=1e-6)
    )


def test_gradient_boosting_matches_brute_force_residual_fitting(
    spark, coarse_rows, coarse_models
):
    x, y = coarse_rows.x, coarse_rows.y
    expected = np.full(len(y), y.mean())
    for _ in range(5):
        expected += 0.1 * brute_force_tree_predict(x, y - expected, 2)
    assert predict(spark, coarse_models[FIVE_STAGE_BOOSTING_SPEC], x) == pytest.approx(
        expected, abs=1e-9
    )


def test_robust_losses_tolerate_target_outlier(spark, sides):
    train, test = sides
    losses = "absolute_error", "huber", "quantile"
    params = {"n_estimators": 20, "learning_rate": 0.4, "max_depth": 3}
    specs = [ModelSpec.of("gradient_boosting", loss=loss, **params) for loss in losses]
    models = fit_all(spark, specs, train._replace(y=np.append(1e7, train.y[1:])))
    absolute_pred, huber_pred, p90_pred = (
        predict(spark, model, test.x) for model in models.values()
    )
    assert (
        np.median(np.abs(test.y - absolute_pred)) < 2
        and np.median(np.abs(test.y - huber_pred)) < 2
    )
    assert 0.85 < (test.y <= p90_pred).mean() < 0.93


@pytest.mark.parametrize("outlier", [1e9, 1e12])
def test_leaf_means_retain_precision_with_outlier(spark, sides, outlier):
    rows = sides[0]._replace(y=np.append(outlier, sides[0].y[1:]))
    with make_dataset(spark, rows) as train:
        predictions_pdf = (
            fit(ModelSpec.of("decision_tree"), train)
            .with_tree_outputs(train.rows)
            .toPandas()
        )
    leaf_means = predictions_pdf.groupby(predictions_pdf.leaf_ids.str[0]).y.transform(
        "mean"
    )
    assert predictions_pdf.predicted.to_numpy() == pytest.approx(
        leaf_means.to_numpy(), rel=1e-12, abs=1e-7
    )
    assert leaf_means.nunique() > 100


def test_tree_splits_on_highly_sparse_feature(spark):
    df = spark.range(400_000).selectExpr(
        "id", "double(id % 40000 = 7) AS rare", "sin(id) AS noise", "5 * rare AS y"
    )
    with Dataset(df, ColumnRoles("id", ("noise", "rare"), "y")) as train:
        assert fit(ModelSpec.of("decision_tree", max_depth=1), train).importances() == {
            "noise": 0,
            "rare": 1,
        }


@pytest.mark.parametrize("n_terms", [10**3, 10**12])
def test_exact_sums_retain_precision_for_any_row_count(n_terms):
    values = np.append(np.random.default_rng(1).normal(size=999), 1e9)
    limbs = ExactSums.of(n_terms, 1e9, 1e-9).split(values)
    assert limbs.sum(axis=0) == pytest.approx(values, abs=1e-9, rel=1e-15)
    assert (
        list(limbs.sum(axis=1))
        == list(limbs[:, ::-1].cumsum(axis=1)[:, -1])
        == list(map(math.fsum, limbs))
    )


def test_buckets_are_independent_of_partitioning():
    rng = np.random.default_rng(2)
    values = np.append(rng.normal(size=2990) * 1e3, [0.0, -0.0] * 5)
    group_ids = rng.integers(0, 3, 3000)
    partials = [
        Buckets.of(group_ids[idx], values[idx], 4, 50)
        for idx in np.array_split(np.argsort(np.abs(values)), 7)
    ]
    expected = Buckets.of(group_ids, values, 4, 50)
    merged = reduce(Buckets.merge, partials)
    assert (
        all(map(np.array_equal, expected, merged))
        and expected.size.sum() == 3000
        and np.bincount(expected.group).max() <= 50
    )


def test_quantiles_are_exact_over_any_range(spark):
    y = np.append(1 + np.random.default_rng(3).random(5998) * 1e-9, [-1e300, 1e300])
    with make_dataset(spark, Block(np.arange(6000), np.zeros((6000, 1)), y)) as dataset:
        actual = quantiles(
            dataset.blocks.training(TrainingSubset()),
            lambda block: (block.ids % 2 * 2, block.y),
            4,
            0.9,
        )
    even_p90, odd_p90 = (
        np.quantile(y[offset::2], 0.9, method="inverted_cdf") for offset in (0, 1)
    )
    assert list(actual) == [even_p90, 0, odd_p90, 0]


def test_depth_limit_of_30_applies_to_bagging_but_not_decision_tree(spark):
    """Each feature isolates a single row, so the tree needs one level per row."""
    rows = Block(np.arange(45), np.eye(45), np.arange(45.0))
    specs = ModelSpec.of("bagging", n_estimators=1, bootstrap=False), ModelSpec.of(
        "decision_tree", max_depth=None
    )
    models = fit_all(spark, specs, rows).values()
    assert [len(set(predict(spark, model, rows.x))) for model in models] == [31, 45]


def test_extra_trees_sample_thresholds_from_full_range(spark, sides):
    crim = sides[0].x[:, [FEATURES.index("crim")]]
    stump_spec = ModelSpec.of("extra_trees", n_estimators=400, max_depth=1)
    grid = np.linspace(crim.min(), crim.max(), 20_001)[:, None]
    threshold_indices = np.flatnonzero(
        np.diff(
            predict(
                spark,
                fit_all(spark, [stump_spec], sides[0]._replace(x=crim))[stump_spec],
                grid,
            )
        )
    )
    assert (
        len(threshold_indices) > 380
        and np.bincount(threshold_indices // 5000).min() > 70
    )


@pytest.mark.parametrize("model_type", ["gradient_boosting", "random_forest"])
def test_training_fails_fast_when_model_exceeds_size_limit(
    spark, coarse_rows, model_type
):
    low_limits = {limits.BROADCAST_BYTES_KEY: 2000, limits.ROWS_PER_TASK: 2}
    with settings(spark, low_limits), pytest.raises(ValueError, match="outgrowing"):
        fit_all(
            spark,
            [ModelSpec.of(model_type, n_estimators=1000, max_depth=6)],
            coarse_rows,
        )


def test_leaves_predict_mean_of_their_training_rows(spark, medium_dir):
    for depth, pdf in (
        queries.fit_decision_tree(spark, medium_dir).toPandas().groupby("max_depth")
    ):
        leaf_means = pdf[pdf.split == "train"].groupby("leaf_id").actual.mean()
        test_pdf = pdf[pdf.split == "test"]
        assert pdf.predicted.to_numpy() == pytest.approx(
            leaf_means[pdf.leaf_id].to_numpy(), abs=1e-9
        )
        assert (
            2 ** (depth - 2) < len(leaf_means) <= 2**depth
            and r2(test_pdf.actual, test_pdf.predicted) > 0.75
        )


def test_bagging_averages_and_outperforms_individual_trees(spark, medium_dir, sides):
    pdf = to_sorted_pandas(queries.fit_bagging(spark, medium_dir))
    tree_predictions = np.stack(pdf.tree_predictions)
    assert tree_predictions.shape[
        1
    ] == 20 and pdf.predicted.to_numpy() == pytest.approx(tree_predictions.mean(axis=1))
    assert (
        sides[0].y.min() <= tree_predictions.min()
        and tree_predictions.max() <= sides[0].y.max()
    )
    assert r2(pdf.actual, pdf.predicted) > max(
        r2(pdf.actual, y_pred) for y_pred in tree_predictions.T
    )


DISTRIBUTED_SPECS = [
    ModelSpec.of("decision_tree", criterion="absolute_error", max_depth=5),
    ModelSpec.of("decision_tree", max_depth=1),
    ModelSpec.of(
        "random_forest", n_estimators=4, max_features="sqrt", min_samples_split=5
    ),
    ModelSpec.of("extra_trees", n_estimators=3, max_depth=7),
    ModelSpec.of("bagging", n_estimators=3, max_features=0.6, max_samples=0.8),
    ModelSpec.of("gradient_boosting", n_estimators=7, max_depth=2),
    ModelSpec.of(
        "gradient_boosting", n_estimators=2, max_depth=2, loss="huber", subsample=0.7
    ),
    ModelSpec.of("adaboost", n_estimators=6),
]


@pytest.fixture(scope="module")
def in_two_layouts(spark, sides):
    with finely_partitioned(spark, block_rows=400, rows_per_task=600):
        partitioned_models = fit_all(
            spark, DISTRIBUTED_SPECS, sides[0].take(np.argsort(sides[0].y))
        )
    return fit_all(spark, DISTRIBUTED_SPECS, sides[0]), partitioned_models


@pytest.mark.parametrize("spec", DISTRIBUTED_SPECS, ids=lambda spec: spec.run_name)
def test_trees_are_independent_of_partitioning_and_row_order(
    spark, sides, in_two_layouts, spec
):
    baseline_model, partitioned_model = (models[spec] for models in in_two_layouts)
    assert list(predict(spark, baseline_model, sides[1].x)) == list(
        predict(spark, partitioned_model, sides[1].x)
    )
    assert baseline_model.importances() == pytest.approx(
        partitioned_model.importances()
    )


@pytest.mark.parametrize("loss", ["huber", "linear"])
def test_boosted_model_is_independent_of_other_models_in_batch(
    spark, sides, in_two_layouts, loss
):
    spec = next(spec for spec in DISTRIBUTED_SPECS if spec.params.get("loss") == loss)
    batch_specs = [
        spec.with_params(n_estimators=3, learning_rate=0.5),
        spec,
        spec.with_params(learning_rate=0.9),
    ]
    batched_model = fit_all(spark, batch_specs, sides[0])[spec]
    baseline_model = in_two_layouts[0][spec]
    assert (
        batched_model.predictor.nodes.tobytes()
        == baseline_model.predictor.nodes.tobytes()
    )


def test_root_lookahead_does_not_change_trees_on_hit_or_miss(spark, sides, monkeypatch):
    spec = ModelSpec.of(
        "gradient_boosting", n_estimators=8, max_depth=3, min_samples_leaf=30
    )
    specs = [spec, spec.with_params(n_estimators=4, learning_rate=1.0, subsample=0.2)]
    original_of_children = Lookahead._of_children
    hit_outcomes = set()

    def of_children_spy(*args):
        hit_outcomes.add((result := original_of_children(*args)) is not None)
        return result

    def fit_and_serialize_nodes():
        return [
            model.predictor.nodes.tobytes()
            for model in fit_all(spark, specs, sides[0]).values()
        ]

    monkeypatch.setattr(Lookahead, "_of_children", of_children_spy)
    nodes_with_lookahead = fit_and_serialize_nodes()
    monkeypatch.setattr(boosting, "Lookahead", lambda *_: None)
    assert nodes_with_lookahead == fit_and_serialize_nodes() and hit_outcomes == {
        True,
        False,
    }


def test_forest_over_broadcast_limit_is_scored_by_join(spark, coarse_rows):
    spec, x, y = (
        ModelSpec.of("random_forest", n_estimators=3, max_depth=5, bootstrap=False),
        *coarse_rows[1:3],
    )
    with force_large_data_plans(
        spark, rows_per_task=400, broadcast_bytes=1500
    ), make_dataset(spark, coarse_rows) as train:
        model = fit(spec, train)
        assert (
            "CoGroups"
            in model.with_tree_outputs(train.rows)._jdf.queryExecution().toString()
        )
        *predictions, invalid_row_prediction = predict(
            spark, model, np.vstack([x, [[np.inf, 1, 1]]])
        )
        reduced_predictions = predict(
            spark, model.reduced_to(spec.with_params(n_estimators=2, max_depth=3)), x
        )
    assert predictions == pytest.approx(
        brute_force_tree_predict(x, y, 5), abs=1e-9
    ) and np.isnan(invalid_row_prediction)
    assert reduced_predictions == pytest.approx(
        brute_force_tree_predict(x, y, 3), abs=1e-9
    )


@pytest.mark.parametrize("plan", ["broadcast forest", "joined forest", "neighbours"])
def test_scoring_handles_duplicate_null_or_missing_keys(spark, coarse_rows, plan):
    query_rows = coarse_rows.take([0, 1, 2, 3, 3, 0])
    spec = ModelSpec.of("knn")
    expected = brute_force_knn_predict(coarse_rows, query_rows.x, 5, "uniform")
    if plan != "neighbours":
        spec = ModelSpec.of(
            "random_forest", n_estimators=3, max_depth=5, bootstrap=False
        )
        expected = brute_force_tree_predict(
            coarse_rows.x, coarse_rows.y, 5, asked=query_rows.x
        )
    keyless_df = (
        make_dataset(spark, query_rows._replace(y=expected)).rows.drop("id").coalesce(1)
    )
    with force_large_data_plans(spark, 400, 1500 if plan == "joined forest" else 2**28):
        model = fit_all(spark, [spec], coarse_rows)[spec]
        assert model.is_broadcast == (plan == "broadcast forest")
        for input_df in (
            keyless_df,
            keyless_df.selectExpr(
                "*", "explode(array(7L, null)) AS id", "0 AS predicted"
            ),
        ):
            scored = model.transform(input_df).toArrow().to_pydict()
            assert len(scored["y"]) == input_df.count() and scored[
                "predicted"
            ] == pytest.approx(scored["y"], abs=1e-9)


def test_boosting_job_batches_respect_broadcast_limit(spark):
    jobs = [
        Job(ModelSpec.of("gradient_boosting", learning_rate=rate / 10))
        for rate in range(1, 6)
    ]
    assert list(map(len, group_related_jobs(spark, jobs))) == [5]
    with settings(spark, {limits.BROADCAST_BYTES_KEY: 250_000}):
        assert list(map(len, group_related_jobs(spark, jobs))) == [2, 2, 1]
