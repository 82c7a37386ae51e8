"""Queries that fit each model on the standard 80/20 split of the feature table in a data directory."""

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, get, isnotnull, lit, posexplode, size
from fitledger.models import linear
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import (
    ColumnRoles,
    Split,
    SplitConfig,
    require_rows,
    build_multi_split_dataset,
    split_table,
)
from fitledger.models.fitting import evaluate, fit, predictions
from fitledger.models.moments import moments_by
from fitledger.models.neighbors import (
    SearchConfig,
    predict_from_neighbors,
    with_neighbors,
)
from fitledger.operators.metrics import METRICS
from fitledger.session import create_local_df, run_concurrently
from fitledger.sources.schemas import KEY_COLUMN, TARGET, load

PENALISED_TERMS = "term string, coefficient double, objective double, test_r2 double, train_size bigint"
# Non-default model options that a configuration may request.
VARIANTS = (
    *(
        ModelSpec.of(model_type, fit_intercept=False)
        for model_type in ("linear_regression", "ridge", "huber")
    ),
    ModelSpec.of("sgd", loss="huber", penalty="l1"),
    ModelSpec.of("sgd", loss="epsilon_insensitive", penalty="elasticnet"),
    ModelSpec.of("sgd", penalty=None, learning_rate="adaptive"),
    *(
        ModelSpec.of("decision_tree", criterion=name)
        for name in ("friedman_mse", "absolute_error", "poisson")
    ),
    ModelSpec.of("decision_tree", splitter="random"),
    ModelSpec.of("random_forest", max_features="log2"),
    ModelSpec.of("random_forest", max_features=0.5, bootstrap=False),
    ModelSpec.of("bagging", max_samples=0.5, max_features=0.7),
    ModelSpec.of("bagging", max_samples=0.5, bootstrap=False, bootstrap_features=True),
    *(
        ModelSpec.of("gradient_boosting", loss=name)
        for name in ("absolute_error", "huber", "quantile")
    ),
    ModelSpec.of("gradient_boosting", subsample=0.5),
    *(ModelSpec.of("adaboost", loss=name) for name in ("square", "exponential")),
    *(ModelSpec.of("svr", kernel=name) for name in ("linear", "poly", "sigmoid")),
    ModelSpec.of("knn", p=1),
)


def _standard_split(spark: SparkSession, data_dir: str) -> Split:
    return split_table(load(spark, data_dir, "tracts"))


def _term_rows(terms: dict[str, float], **common_fields: Any) -> list[dict[str, Any]]:
    return [
        {"term": term, "coefficient": coefficient, **common_fields}
        for term, coefficient in terms.items()
    ]


def _least_squares_terms(
    df: DataFrame, specs: Sequence[ModelSpec], columns: ColumnRoles = ColumnRoles()
) -> list[dict[str, Any]]:
    """Fit least-squares models in one pass over the data and return their terms, objective and test R2."""
    moments_by_split = moments_by(
        SplitConfig(columns).mark(df), columns.values, ["split"]
    )
    train = moments_by_split.get(("train",))
    test = moments_by_split.get(("test",))
    require_rows(train is not None)
    rows = []
    for spec in specs:
        predictor = linear.solve(train, spec)
        objective = predictor.mean_squared_error(train) / 2 + linear.penalty(
            predictor.weights, *linear.penalties(spec, train.n)
        )
        metrics = {
            "objective": objective,
            "test_r2": test and predictor.scores(test)["r2_score"],
            "train_size": train.n,
        }
        rows += _term_rows(predictor.terms(columns.features), **metrics, **spec.params)
    return rows


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares and return its coefficients and test R2."""
    rows = _least_squares_terms(
        load(spark, data_dir, "tracts"), [ModelSpec.of("linear_regression")]
    )
    return create_local_df(
        spark,
        rows,
        "term string, coefficient double, train_size bigint, test_r2 double",
    )


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression at three regularisation strengths and return the coefficients and test R2."""
    specs = [ModelSpec.of("ridge", alpha=alpha) for alpha in (0.1, 1.0, 10.0)]
    rows = _least_squares_terms(load(spark, data_dir, "tracts"), specs)
    return create_local_df(
        spark, rows, "alpha double, term string, coefficient double, test_r2 double"
    )


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso with alpha 0.1 and return its coefficients, which are exactly 0 for dropped features."""
    rows = _least_squares_terms(
        load(spark, data_dir, "tracts"), [ModelSpec.of("lasso", alpha=0.1)]
    )
    return create_local_df(spark, rows, PENALISED_TERMS)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net with alpha 0.5 and an L1 ratio of 0.5 and return its coefficients."""
    rows = _least_squares_terms(
        load(spark, data_dir, "tracts"),
        [ModelSpec.of("elastic_net", alpha=0.5, l1_ratio=0.5)],
    )
    return create_local_df(spark, rows, PENALISED_TERMS)


def fit_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least squares for home value on three features, and for air pollution on all other columns."""
    tracts_df = load(spark, data_dir, "tracts")
    column_roles = [
        ColumnRoles.choose(tracts_df.columns, "medv", ["rm", "ptratio", "lstat"]),
        ColumnRoles.choose(tracts_df.columns, "nox"),
    ]

    def fit_terms(columns: ColumnRoles) -> list[dict[str, Any]]:
        rows = _least_squares_terms(
            tracts_df, [ModelSpec.of("linear_regression")], columns
        )
        return [row | {"target_column": columns.target} for row in rows]

    schema = "target_column string, term string, coefficient double, train_size bigint, test_r2 double"
    return create_local_df(
        spark,
        [
            row
            for rows in run_concurrently(spark, fit_terms, column_roles)
            for row in rows
        ],
        schema,
    )


def fit_huber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit outlier-robust Huber regression and return its coefficients and residual scale."""
    with _standard_split(spark, data_dir) as split:
        model = fit(ModelSpec.of("huber"), split.train)
        metrics = {
            "test_r2": evaluate(model, split.test)["r2_score"],
            "train_size": split.train.size,
        }
    terms = model.terms() | {"scale": model.predictor.scale}
    return create_local_df(
        spark,
        _term_rows(terms, objective=model.predictor.objective, **metrics),
        PENALISED_TERMS,
    )


def fit_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model by stochastic gradient descent and return its coefficients for standardised features."""
    with _standard_split(spark, data_dir) as split:
        model = fit(ModelSpec.of("sgd"), split.train)
        moments = split.train.moments
        metrics = {
            "test_r2": evaluate(model, split.test)["r2_score"],
            "train_size": moments.n,
        }
    predictor = model.predictor
    weights = predictor.weights * moments.feature_scale
    terms = dict(zip(model.columns.features, weights)) | {
        "intercept": predictor.predict(moments.mean[:-1])
    }
    objective = predictor.mean_squared_error(moments) / 2 + linear.penalty(
        weights, *linear.penalties(model.spec, moments.n)
    )
    return create_local_df(
        spark, _term_rows(terms, objective=objective, **metrics), PENALISED_TERMS
    )


def fit_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit support-vector regression with an RBF kernel and return its test predictions."""
    with _standard_split(spark, data_dir) as split:
        model = fit(ModelSpec.of("svr"), split.train)
    return predictions(model, split.test).select(
        KEY_COLUMN, "actual", lit(model.predictor.gamma).alias("gamma"), "predicted"
    )


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid row's leaf ID and prediction for decision trees of maximum depth 5 and 10."""
    split_df = SplitConfig().mark(load(spark, data_dir, "tracts"))
    with Split.of(split_df) as split:
        deep_tree = fit(ModelSpec.of("decision_tree", max_depth=10), split.train)
    prediction_dfs = (
        tree.with_tree_outputs(split_df).select(
            lit(tree.spec.params["max_depth"]).alias("max_depth"),
            *(
                KEY_COLUMN,
                "split",
                col(TARGET).alias("actual"),
                get("leaf_ids", 0).alias("leaf_id"),
                "predicted",
            ),
        )
        for tree in (
            deep_tree.reduced_to(deep_tree.spec.with_params(max_depth=5)),
            deep_tree,
        )
    )
    return reduce(DataFrame.unionByName, prediction_dfs)


def _test_predictions(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    with _standard_split(spark, data_dir) as split:
        return predictions(fit(spec, split.train), split.test)


def fit_extra_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 extremely randomised trees and return the test predictions."""
    return _test_predictions(spark, data_dir, ModelSpec.of("extra_trees"))


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 gradient-boosted trees and return the test predictions."""
    return _test_predictions(spark, data_dir, ModelSpec.of("gradient_boosting"))


def fit_adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost and return each test row's per-tree predictions, tree weights and weighted median prediction."""
    with _standard_split(spark, data_dir) as split:
        model = fit(ModelSpec.of("adaboost"), split.train)
    tree_weights = lit(model.predictor.weights.tolist()).alias("tree_weights")
    outputs_df = model.with_tree_outputs(split.test.rows)
    return outputs_df.select(
        KEY_COLUMN,
        col(TARGET).alias("actual"),
        "predicted",
        "tree_predictions",
        tree_weights,
    )


def fit_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 fully grown bagged trees and return each test row's per-tree predictions and their mean."""
    with _standard_split(spark, data_dir) as split:
        outputs_df = fit(
            ModelSpec.of("bagging", n_estimators=20), split.train
        ).with_tree_outputs(split.test.rows)
    return outputs_df.select(
        KEY_COLUMN, col(TARGET).alias("actual"), "predicted", "tree_predictions"
    )


def _knn_predictions(
    split: Split, config: SearchConfig, weights: str = "uniform"
) -> DataFrame:
    neighbors_df = with_neighbors(
        split.test.rows, split.train.rows, split.train.columns, config
    )
    predicted = predict_from_neighbors(
        {"n_neighbors": config.k, "weights": weights}
    ).alias("predicted")
    return neighbors_df.filter(isnotnull("neighbors")).select(
        KEY_COLUMN, col(TARGET).alias("actual"), predicted, "neighbors"
    )


def knn_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row as the mean target of its five nearest training rows."""
    return _knn_predictions(_standard_split(spark, data_dir), SearchConfig(5)).select(
        *(KEY_COLUMN, "actual", "predicted"),
        element_at("neighbors", 1).neighbor_id.alias("nearest_id"),
        element_at("neighbors", -1).distance.alias("farthest_distance"),
    )


def knn_distance_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row from its ten nearest training rows, weighted by inverse distance."""
    n_identical = size(
        F.filter("neighbors", lambda neighbor: neighbor.distance == 0)
    ).alias("n_identical")
    return _knn_predictions(
        _standard_split(spark, data_dir), SearchConfig(10), "distance"
    ).select(KEY_COLUMN, "actual", "predicted", n_identical)


def knn_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours per test row, pruning regions that offer little improvement."""
    split = _standard_split(spark, data_dir)
    require_rows(split.train.size)
    exploded_df = _knn_predictions(split, SearchConfig(5, slack=1.5)).select(
        KEY_COLUMN, "predicted", posexplode("neighbors").alias("place", "near")
    )
    return exploded_df.select(
        KEY_COLUMN,
        (col("place") + 1).alias("neighbor_no"),
        "near.neighbor_id",
        "near.distance",
        "predicted",
    )
