"""Hyperparameter tuning with encoding and scaling fitted per fold, to avoid data leakage from held-out rows."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitledger.models.base import ChainModel
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import SplitConfig, split_table
from fitledger.models.fitting import evaluate
from fitledger.models.stages import preprocessing_chain
from fitledger.models.tuning import grid
from fitledger.operators.metrics import METRIC_COLUMNS, METRICS, regression_metrics
from fitledger.operators.splits import with_fold
from fitledger.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from fitledger.session import create_local_df, materialize

FOLD_SCORE_COLUMNS = (
    f"params map<string, string>, fold int, n_rows bigint, {METRIC_COLUMNS}"
)
MAX_CONCURRENT_EVALUATIONS = 8


class TunedPipeline(NamedTuple):
    """Tuning result. ``model`` is the best model, reloaded from ``path``."""

    model: ChainModel
    path: str
    cv_r2_mean: float


class FoldEvaluator(Evaluator):
    """Evaluates held-out folds by R2 and records per-fold ``scores``, since ``CrossValidator`` reports only means."""

    def __init__(self, target: str):
        super().__init__()
        self.target = target
        self.scores: list[dict[str, Any]] = []

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions = dataset.select(
            "fold", col(self.target).alias("actual"), "predicted"
        )
        (fold_metrics,) = regression_metrics(predictions, ["fold"]).collect()
        self.scores.append(fold_metrics.asDict() | dataset.schema["predicted"].metadata)
        return fold_metrics.r2_score


def tune_chain(
    workspace: Workspace,
    df: DataFrame,
    model_type: str,
    param_grid: Mapping[str, Sequence[Any]],
    categorical: Sequence[str] = (),
    n_folds: int = 5,
    rule: SplitConfig = SplitConfig(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> TunedPipeline:
    """Cross-validate a ``preprocessing_chain`` over ``param_grid``, then refit, save and log the best model.

    Folds are contiguous blocks of the training rows and must be non-empty. The highest mean R2 is selected, with ties
    broken by grid order. Per-fold metrics are written to the ``fold_scores`` table.
    """
    specs = grid(model_type, param_grid)
    spark = workspace.spark
    split = split_table(df, rule)
    pipeline = preprocessing_chain(ModelSpec.of(model_type), rule.columns, categorical)
    grid_builder = ParamGridBuilder()
    evaluator = FoldEvaluator(rule.columns.target)
    for name, values in param_grid.items():
        grid_builder.addGrid(pipeline.getStages()[-1].getParam(name), values)
    cross_validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid_builder.build(),
        evaluator=evaluator,
        numFolds=n_folds,
        foldCol="fold",
        parallelism=MAX_CONCURRENT_EVALUATIONS,
    )
    settings = {
        "specs": specs,
        "categorical": categorical,
        "n_folds": n_folds,
        "rule": rule,
        "name": experiment,
    }
    with workspace.execution("chain", **settings) as execution:
        run = execution.run(
            experiment,
            f"{model_type}_chain",
            params={"model_type": model_type, "cv_folds": n_folds},
        )
        with workspace.runs.track(run):
            cv_model = cross_validator.fit(
                materialize(with_fold(split.train.rows, rule.columns.key, n_folds))
            )
            workspace.table("fold_scores").replace(
                create_local_df(spark, evaluator.scores, FOLD_SCORE_COLUMNS).coalesce(1)
            )
            path = workspace.models.save(run.run_name, cv_model.bestModel)
            model = workspace.models.load(run.run_name)
            test_metrics = evaluate(model, split.test)
            cv_r2_mean = float(max(cv_model.avgMetrics))
            run.params |= model.spec.params | {"test_size": test_metrics["test_size"]}
            run.metrics = {name: test_metrics[name] for name in METRICS} | {
                "cv_r2_mean": cv_r2_mean
            }
            run.artifact_uri = path.removesuffix("/model")
    return TunedPipeline(model, path, cv_r2_mean)
