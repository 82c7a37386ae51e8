"""Test linear and kernel models against independent reference solutions."""

import numpy as np
import pytest

from fitledger.models import queries
from fitledger.models.blocks import Block
from fitledger.models.catalog import ModelSpec
from fitledger.models.convergence import ConvergenceWarning
from fitledger.models.data import ColumnRoles, Dataset
from fitledger.models.fitting import fit
from fitledger.sources.schemas import FEATURES, VALUE_COLUMNS
from tests.support import (
    predict_linear,
    index_by_key,
    fit_all,
    r2,
    fit_ridge_coefficients,
    split_in_memory,
)

TERMS = (*FEATURES, "intercept")


def get_coefficients(rows, names=TERMS):
    coefficients = {row.term: row.coefficient for row in rows}
    assert coefficients.keys() == set(names)
    return np.array([coefficients[name] for name in names])


def test_least_squares(spark, medium_dir, awkward_dir):
    for data_dir in (medium_dir, awkward_dir):
        train, test = split_in_memory(data_dir)
        rows = queries.fit_least_squares(spark, data_dir).collect()
        assert get_coefficients(rows) == pytest.approx(
            fit_ridge_coefficients(train), abs=1e-9
        )
        assert rows[0].test_r2 == pytest.approx(
            r2(test.y, predict_linear(get_coefficients(rows), test.x))
        )
        assert rows[0].train_size == len(train.y)


def test_collinear_features_yield_minimum_norm_solution(spark):
    df = spark.range(50).selectExpr(
        "id", "sin(id) AS a", "1000 * sin(id) AS b", "0.3d AS c", "1 + sin(id) AS y"
    )
    coefs = fit(
        ModelSpec.of("linear_regression"),
        Dataset(df, ColumnRoles("id", ("a", "b", "c"), "y")),
    ).terms()
    assert coefs == pytest.approx(
        {"a": 1 / (1 + 1e6), "b": 1000 / (1 + 1e6), "c": 0, "intercept": 1}
    )


def test_large_feature_offset_preserves_precision(spark):
    df = spark.range(500).selectExpr(
        "id", "1e12 + id % 37 AS a", "double(id) AS b", "2 * (id % 37) - id AS y"
    )
    coefs = fit(
        ModelSpec.of("linear_regression"),
        Dataset(df, ColumnRoles("id", ("a", "b"), "y")),
    ).terms()
    assert coefs == pytest.approx({"a": 2, "b": -1, "intercept": -2e12}, rel=1e-12)


def test_ridge(spark, medium_dir):
    train = split_in_memory(medium_dir)[0]
    rows = queries.fit_ridge(spark, medium_dir).collect()
    for alpha in (0.1, 1, 10):
        assert get_coefficients(
            row for row in rows if row.alpha == alpha
        ) == pytest.approx(fit_ridge_coefficients(train, alpha), abs=1e-9)


def test_without_intercept(spark, medium_dir):
    train = split_in_memory(medium_dir)[0]
    specs = [
        ModelSpec.of(model_type, fit_intercept=False)
        for model_type in ("linear_regression", "huber")
    ]
    ols, huber = (model.predictor for model in fit_all(spark, specs, train).values())
    assert ols.intercept == huber.intercept == 0
    assert ols.weights == pytest.approx(np.linalg.lstsq(train.x, train.y)[0])


def test_custom_target_and_feature_columns(spark, medium_dir):
    rows = queries.fit_chosen_columns(spark, medium_dir).collect()
    for target, features in {
        "medv": ("rm", "ptratio", "lstat"),
        "nox": [name for name in VALUE_COLUMNS if name != "nox"],
    }.items():
        train = split_in_memory(medium_dir, features, target)[0]
        target_rows = [row for row in rows if row.target_column == target]
        assert get_coefficients(target_rows, (*features, "intercept")) == pytest.approx(
            fit_ridge_coefficients(train), abs=1e-9
        )
        assert target_rows[0].train_size == len(train.y)


@pytest.mark.parametrize(
    ("target", "features"),
    [("medv", ["rooms"]), ("medv", ["medv"]), ("price", None), ("medv", ["tract_id"])],
)
def test_invalid_column_selection_raises(target, features):
    with pytest.raises(ValueError):
        ColumnRoles.choose(["tract_id", *VALUE_COLUMNS], target, features)


@pytest.mark.parametrize(
    ("query", "l1", "l2"),
    [(queries.fit_lasso, 0.1, 0.0), (queries.fit_elastic_net, 0.25, 0.25)],
)
def test_sparse_models_satisfy_kkt_conditions(spark, medium_dir, query, l1, l2):
    train = split_in_memory(medium_dir)[0]
    rows = query(spark, medium_dir).collect()
    coefs = get_coefficients(rows)
    weights = coefs[:-1]
    residual = train.y - predict_linear(coefs, train.x)
    neg_gradient = (train.x - train.x.mean(axis=0)).T @ residual / len(
        residual
    ) - l2 * weights
    assert neg_gradient[weights != 0] == pytest.approx(
        l1 * np.sign(weights[weights != 0]), abs=1e-7
    )
    assert (
        np.abs(neg_gradient[weights == 0]).max() <= l1
        and weights[FEATURES.index("nox")] == 0
    )
    assert residual.mean() == pytest.approx(0, abs=1e-9)
    assert rows[0].objective == pytest.approx(
        np.square(residual).mean() / 2
        + l1 * np.abs(weights).sum()
        + l2 / 2 * weights @ weights
    )


def test_huber_converges_to_minimum(spark, medium_dir):
    train = split_in_memory(medium_dir)[0]
    rows = queries.fit_huber(spark, medium_dir).collect()
    design = np.column_stack([train.x, np.ones(len(train.y))])

    def objective(coefs, scale):
        z = np.abs(train.y - design @ coefs) / scale
        return (
            scale + scale * np.where(z < 1.35, z**2, 2.7 * z - 1.8225)
        ).sum() + 1e-4 * coefs[:-1] @ coefs[:-1]

    # Reference solution: Huber's iteration on winsorized residuals, which converges slowly but reliably.
    coefs, scale, pseudoinverse = (
        fit_ridge_coefficients(train),
        1.0,
        np.linalg.pinv(design),
    )
    for _ in range(500):
        clipped_residuals = np.clip(
            train.y - design @ coefs, -1.35 * scale, 1.35 * scale
        )
        coefs, scale = coefs + pseudoinverse @ clipped_residuals, np.sqrt(
            np.square(clipped_residuals).mean()
        )
    *fitted_coefs, fitted_scale = get_coefficients(rows, (*TERMS, "scale"))
    assert rows[0].objective == pytest.approx(
        objective(np.array(fitted_coefs), fitted_scale), rel=1e-12
    )
    assert rows[0].objective == pytest.approx(objective(coefs, scale), rel=1e-6)


def test_gradient_descent_converges_near_minimum(
    spark, small_dir, medium_dir, awkward_dir
):
    for data_dir in (small_dir, medium_dir, awkward_dir):
        train, rows = (
            split_in_memory(data_dir)[0],
            queries.fit_sgd(spark, data_dir).collect(),
        )
        scaled = train._replace(
            x=(train.x - train.x.mean(axis=0))
            / np.where(np.ptp(train.x, axis=0), train.x.std(axis=0), 1)
        )
        fitted_loss, optimal_loss = (
            np.square(scaled.y - predict_linear(coefs, scaled.x)).mean() / 2
            + 5e-5 * coefs[:-1] @ coefs[:-1]
            for coefs in (
                get_coefficients(rows),
                fit_ridge_coefficients(scaled, 1e-4 * len(train.y)),
            )
        )
        assert (
            rows[0].objective == pytest.approx(fitted_loss)
            and fitted_loss < 1.01 * optimal_loss
        )


def test_gradient_descent_options(spark, medium_dir):
    train, test = split_in_memory(medium_dir)
    schedules = {
        "l2": "constant",
        "l1": "optimal",
        "elasticnet": "adaptive",
        None: "invscaling",
    }
    specs = [
        ModelSpec.of("sgd", loss=loss, penalty=penalty, learning_rate=schedule)
        for loss in ("squared_error", "huber", "epsilon_insensitive")
        for penalty, schedule in schedules.items()
    ]
    for spec, model in fit_all(spark, specs, train).items():
        assert r2(test.y, model.predictor.predict(test.x)) > 0.65, spec.run_name


@pytest.mark.parametrize(
    ("model_type", "limit"),
    [("huber", "max_iter"), ("sgd", "max_iter"), ("svr", "max_passes")],
)
def test_solvers_warn_at_iteration_limit(spark, small_dir, model_type, limit):
    with pytest.warns(ConvergenceWarning, match=f"within {limit}=2"):
        fit_all(
            spark,
            [ModelSpec.of(model_type, **{limit: 2})],
            split_in_memory(small_dir)[0],
        )


def solve_svr_dual(kernel, y, cost, epsilon):
    """Solve the SVR dual by sequential minimal optimisation (SMO), updating the maximal violating pair at each step."""
    beta, gradient = np.zeros(len(y)), -y.copy()
    while True:
        up = np.where(
            beta < cost, gradient + np.where(beta >= 0, epsilon, -epsilon), np.inf
        )
        down = np.where(
            beta > -cost, gradient + np.where(beta > 0, epsilon, -epsilon), -np.inf
        )
        i, j = up.argmin(), down.argmax()
        if down[j] - up[i] < 1e-3:
            return beta, -(down[j] + up[i]) / 2
        max_step = min(
            cost - beta[i] if beta[i] >= 0 else -beta[i],
            beta[j] if beta[j] > 0 else beta[j] + cost,
        )
        step = min(
            max_step,
            (down[j] - up[i])
            / max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12),
        )
        beta[i], beta[j] = beta[i] + step, beta[j] - step
        gradient += step * (kernel[i] - kernel[j])


def test_rbf_svr_approximates_exact_solution(spark, medium_dir):
    train, test = split_in_memory(medium_dir)
    gamma = 1 / (13 * train.x.var())

    def kernel(x):
        return np.exp(
            -gamma
            * (
                np.square(x).sum(axis=1)[:, None]
                - 2 * x @ train.x.T
                + np.square(train.x).sum(axis=1)
            )
        )

    beta, intercept = solve_svr_dual(kernel(train.x), train.y, 1.0, 0.1)
    rows = index_by_key(queries.fit_svr(spark, medium_dir), "tract_id")
    errors = [rows[key]["predicted"] for key in test.ids] - (
        kernel(test.x) @ beta + intercept
    )
    assert np.sqrt(np.square(errors).mean()) < 0.03 * train.y.std()
    assert rows[test.ids[0]]["gamma"] == pytest.approx(gamma)


@pytest.mark.parametrize(("name", "degree"), [("linear", 1), ("poly", 3)])
def test_dot_product_kernels_approximate_exact_solution(spark, name, degree):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 4))
    y = x[:, 0] ** 3 - x[:, 1] + 0.3 * rng.normal(size=400)
    kernel = (x @ x.T / (4 if name == "poly" else 1)) ** degree
    beta, intercept = solve_svr_dual(kernel, y, 2.0, 0.1)
    spec = ModelSpec.of("svr", kernel=name, C=2.0, gamma="auto")
    predictor = fit_all(spark, [spec], Block(np.arange(400), x, y))[spec].predictor
    assert (
        np.sqrt(np.square(predictor.predict(x) - kernel @ beta - intercept).mean())
        < 0.03 * y.std()
    )
