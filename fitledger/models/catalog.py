"""The catalog of supported models and their parameters, and ``ModelSpec``, a model type with its settings."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, isnotnull, lit

from fitledger.operators.splits import DEFAULT_SEED
from fitledger.session import create_local_df
from fitledger.sources.schemas import SCHEMAS

DEFAULT_MODEL = "random_forest"


@dataclass(frozen=True)
class Param:
    """A parameter's default and valid values: the choices in ``allowed``, or numbers of type ``kind`` within bounds.

    Parameters with ``listed=False`` tune this library's own solvers and are excluded from the catalog table.
    """

    default: Any
    kind: str
    low: float | None = None
    high: float | None = None
    low_open: bool = False
    allowed: tuple[str, ...] = ()
    null_ok: bool = False
    listed: bool = True

    def parse(self, text: str | None) -> Any:
        if text is None or text in self.allowed:
            return {"true": True, "false": False}.get(text, text)
        if self.kind == "choice":
            raise ValueError(f"'{text}' is not one of: {', '.join(self.allowed)}.")
        return int(text) if self.kind == "int" else float(text)


@dataclass(frozen=True)
class CatalogEntry:
    """A model definition. ``recorded`` names the parameters logged with every run, even when not overridden."""

    family: str
    description: str
    params: dict[str, Param]
    recorded: tuple[str, ...] = ()


def _choice_param(
    *choices: str, default: str | None = None, null_ok: bool = False
) -> Param:
    return Param(default or choices[0], "choice", allowed=choices, null_ok=null_ok)


def _bool_param(default: bool) -> Param:
    return Param(default, "choice", allowed=("true", "false"))


def _positive_param(default: float, high: float | None = None) -> Param:
    return Param(default, "float", 0, high, low_open=True)


# Defaults, bounds and choices for every parameter. solver, selection, algorithm, leaf_size and n_jobs are accepted for
# compatibility with existing configs but do not affect results. The same goes for tol in models solved exactly.
_SEED = {"random_state": Param(DEFAULT_SEED, "int", 0, null_ok=True)}
_JOBS = {"n_jobs": Param(-1, "int", -1)}
_ALPHA = {"alpha": _positive_param(1.0, 1000)}
_INTERCEPT = {"fit_intercept": _bool_param(True)}
_SOLVER = {
    "solver": _choice_param(
        "auto", "svd", "cholesky", "lsqr", "sparse_cg", "sag", "saga"
    )
}
_ITERATIONS = {"max_iter": Param(1000, "int", 100, 100_000)}
_TREES = {"n_estimators": Param(100, "int", 10, 1000)}
_DEPTH = {"max_depth": Param(10, "int", 1, 100, null_ok=True)}
_NODE_SIZES = {
    "min_samples_split": Param(2, "int", 2, 100),
    "min_samples_leaf": Param(1, "int", 1, 100),
}

CATALOG = {
    "linear_regression": CatalogEntry(
        "linear", "Plain least squares", _INTERCEPT | _SEED
    ),
    "ridge": CatalogEntry(
        "linear",
        "Least squares with squared weights penalised",
        _ALPHA | _INTERCEPT | _SOLVER | _SEED,
        ("alpha", "random_state"),
    ),
    "lasso": CatalogEntry(
        "linear",
        "Least squares with absolute weights penalised",
        _ALPHA
        | _ITERATIONS
        | {"tol": _positive_param(1e-4), "selection": _choice_param("cyclic", "random")}
        | _SEED,
        ("alpha", "random_state"),
    ),
    "elastic_net": CatalogEntry(
        "linear",
        "Least squares with both penalties",
        _ALPHA
        | {"l1_ratio": Param(0.5, "float", 0, 1)}
        | _ITERATIONS
        | {"tol": _positive_param(1e-4)}
        | _SEED,
        ("alpha", "l1_ratio", "random_state"),
    ),
    "huber": CatalogEntry(
        "linear",
        "Linear fit that discounts outliers",
        {
            "epsilon": Param(1.35, "float", 1, 10, low_open=True),
            "max_iter": Param(100, "int", 10, 10_000),
            "alpha": Param(1e-4, "float", 0),
            **_INTERCEPT,
            **_SEED,
        },
        ("epsilon", "max_iter"),
    ),
    "sgd": CatalogEntry(
        "linear",
        "Linear fit by small noisy steps",
        {
            "loss": _choice_param("squared_error", "huber", "epsilon_insensitive"),
            "penalty": _choice_param("l2", "l1", "elasticnet", null_ok=True),
            "alpha": _positive_param(1e-4),
            **_ITERATIONS,
            "tol": _positive_param(1e-3),
            "learning_rate": _choice_param(
                "constant", "optimal", "invscaling", "adaptive", default="invscaling"
            ),
            "eta0": _positive_param(0.01),
            **_SEED,
        },
        ("max_iter", "tol", "random_state"),
    ),
    "decision_tree": CatalogEntry(
        "tree_ensemble",
        "One regression tree",
        {
            **_DEPTH,
            **_NODE_SIZES,
            "criterion": _choice_param(
                "squared_error", "friedman_mse", "absolute_error", "poisson"
            ),
            "target_bins": Param(32, "int", listed=False),
            "splitter": _choice_param("best", "random"),
            **_SEED,
        },
        ("max_depth", "random_state"),
    ),
    "random_forest": CatalogEntry(
        "tree_ensemble",
        "Mean of trees grown on resampled rows",
        {
            **_TREES,
            **_DEPTH,
            **_NODE_SIZES,
            "max_features": Param(
                None, "float", allowed=("sqrt", "log2"), null_ok=True
            ),
            **_JOBS,
            "bootstrap": _bool_param(True),
            **_SEED,
        },
        ("n_estimators", "max_depth", "random_state", "n_jobs"),
    ),
    "extra_trees": CatalogEntry(
        "tree_ensemble",
        "Mean of trees with random cuts",
        _TREES | _DEPTH | _NODE_SIZES | _JOBS | _SEED,
        ("n_estimators", "max_depth", "random_state", "n_jobs"),
    ),
    "gradient_boosting": CatalogEntry(
        "tree_ensemble",
        "Sum of trees fitted to residuals",
        {
            **_TREES,
            "learning_rate": _positive_param(0.1, 1),
            "max_depth": Param(5, "int", 1, 50),
            **_NODE_SIZES,
            "subsample": _positive_param(1.0, 1),
            "loss": _choice_param(
                "squared_error", "absolute_error", "huber", "quantile"
            ),
            **_SEED,
        },
        ("n_estimators", "max_depth", "learning_rate", "random_state"),
    ),
    "adaboost": CatalogEntry(
        "tree_ensemble",
        "Weighted median of trees fitted to reweighted rows",
        {
            "n_estimators": Param(50, "int", 10, 500),
            "learning_rate": _positive_param(1.0, 10),
            "loss": _choice_param("linear", "square", "exponential"),
            **_SEED,
        },
        ("n_estimators", "learning_rate", "random_state"),
    ),
    "bagging": CatalogEntry(
        "tree_ensemble",
        "Mean of fully grown trees",
        {
            "n_estimators": Param(10, "int", 5, 200),
            "max_samples": _positive_param(1.0, 1),
            "max_features": _positive_param(1.0, 1),
            "bootstrap": _bool_param(True),
            "bootstrap_features": _bool_param(False),
            **_JOBS,
            **_SEED,
        },
        ("n_estimators", "random_state", "n_jobs"),
    ),
    "svr": CatalogEntry(
        "other",
        "Kernel fit that ignores small errors",
        {
            "kernel": _choice_param("linear", "poly", "rbf", "sigmoid", default="rbf"),
            "C": _positive_param(1.0, 1000),
            "epsilon": Param(0.1, "float", 0, 10),
            "gamma": Param("scale", "float", allowed=("scale", "auto")),
            "degree": Param(3, "int", 1, 10),
            "n_landmarks": Param(256, "int", listed=False),
            "max_passes": Param(100, "int", listed=False),
            **_SEED,
        },
        ("kernel", "C", "epsilon"),
    ),
    "knn": CatalogEntry(
        "other",
        "Mean target of the closest rows",
        {
            "n_neighbors": Param(5, "int", 1, 100),
            "weights": _choice_param("uniform", "distance"),
            "algorithm": _choice_param("auto", "ball_tree", "kd_tree", "brute"),
            "leaf_size": Param(30, "int", 10, 100),
            "p": Param(2, "int", 1, 5),
            **_JOBS,
            **_SEED,
        },
        ("n_neighbors", "weights", "n_jobs"),
    ),
}


def format_param_value(value: Any) -> str | None:
    """Format a parameter value as it appears in configs and run records."""
    if value is None:
        return None
    return str(value).lower() if isinstance(value, bool) else str(value)


@dataclass(frozen=True)
class ModelSpec:
    """A model type and its parameter overrides, in the order they were given."""

    model_type: str
    overrides: tuple[tuple[str, Any], ...] = ()

    @classmethod
    def of(cls, model_type: str, **overrides: Any) -> Self:
        """Build a spec, rejecting unknown models, parameters and choices. ``max_depth=None`` means no limit.

        The catalog's numeric bounds apply only to configs, so code can still request, for example, three trees.
        """
        rules = _entry(model_type).params
        for name, value in overrides.items():
            if name not in rules:
                raise ValueError(
                    f"{model_type} has no parameter '{name}'; it takes: {', '.join(rules)}."
                )
            is_number = (
                isinstance(value, int | float)
                and not isinstance(value, bool)
                and math.isfinite(value)
            )
            is_valid_choice = (
                rules[name].null_ok
                if value is None
                else format_param_value(value) in rules[name].allowed
            )
            if not is_valid_choice and not (is_number and rules[name].kind != "choice"):
                raise ValueError(
                    f"{model_type} does not accept {value!r} for '{name}'."
                )
        return cls(model_type, tuple(overrides.items()))

    @classmethod
    def parse(cls, model_type: str, config: Mapping[str, str | None]) -> Self:
        """Parse the model section of a config, ignoring keys that are not parameters of the model."""
        rules = _entry(model_type).params
        return cls.of(
            model_type,
            **{
                name: rules[name].parse(text)
                for name, text in config.items()
                if name in rules
            },
        )

    @property
    def family(self) -> str:
        return CATALOG[self.model_type].family

    @property
    def params(self) -> dict[str, Any]:
        """The defaults merged with the overrides. The seed is always set, so every fit is reproducible."""
        params = {
            name: param.default
            for name, param in CATALOG[self.model_type].params.items()
        } | dict(self.overrides)
        return (
            params
            if params["random_state"] is not None
            else params | {"random_state": DEFAULT_SEED}
        )

    @property
    def run_name(self) -> str:
        return "_".join(
            [
                self.model_type,
                *(
                    f"{name}={format_param_value(value)}"
                    for name, value in self.overrides
                ),
            ]
        )

    def with_params(self, **overrides: Any) -> Self:
        return self.of(self.model_type, **(dict(self.overrides) | overrides))


def _entry(model_type: str) -> CatalogEntry:
    if model_type not in CATALOG:
        raise ValueError(
            f"Unknown model '{model_type}'; choose from: {', '.join(CATALOG)}."
        )
    return CATALOG[model_type]


def catalog_rows() -> list[dict[str, Any]]:
    """Return the built-in catalog as rows for the ``model_catalog`` table."""
    return [
        {
            "model_type": model_type,
            "model_family": entry.family,
            "description": entry.description,
            "default_params": {
                name: format_param_value(entry.params[name].default)
                for name in entry.recorded
            },
            "param_rules": [
                {"param": name, **vars(param)}
                for name, param in entry.params.items()
                if param.listed
            ],
        }
        for model_type, entry in CATALOG.items()
    ]


def catalog_frame(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, catalog_rows(), SCHEMAS["model_catalog"])


def with_catalog(df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Left join the catalog on ``model_type`` and add an ``in_catalog`` flag. Unknown models get the family 'other'.

    The catalog has one row per model type and does not grow with the data, so it is always broadcast.
    """
    joined_df = df.join(broadcast(catalog_df), "model_type", "left")
    return joined_df.withColumns(
        {
            "in_catalog": isnotnull("model_family"),
            "model_family": coalesce("model_family", lit("other")),
        }
    )
