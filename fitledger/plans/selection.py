"""Model selection and validation: cross-validation, grid search, reproducibility checks and best-model scoring."""

from collections.abc import Iterator, Mapping, Sequence
from statistics import fmean, pstdev
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, xxhash64

from fitledger import limits
from fitledger.models.catalog import ModelSpec, format_param_value
from fitledger.models.data import Dataset, Split, SplitConfig, require_rows, split_table
from fitledger.models.fitting import evaluate, fit, predictions
from fitledger.models.store import load_model
from fitledger.models.tuning import cross_validate, grid, rank_by_folds
from fitledger.operators.metrics import TOLERANCE, regression_metrics
from fitledger.operators.splits import split_label, with_fold
from fitledger.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from fitledger.session import create_local_df, materialize, run_concurrently
from fitledger.sources.stored import Table
from fitledger.tracking.fields import FINISHED
from fitledger.tracking.run_log import ActiveRun, Run, RunLog, tracking


def cross_validate_tracked(
    workspace: Workspace,
    table: DataFrame,
    specs: Sequence[ModelSpec],
    n_folds: int = 5,
    rule: SplitConfig = SplitConfig(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Cross-validate models on the same training folds, logging a parent run per model and a child run per fold."""
    with workspace.execution(
        "folds", specs=specs, n_folds=n_folds, rule=rule, name=experiment
    ) as execution:
        parent_runs, child_runs = [
            execution.run(experiment, spec.run_name).use_model(spec) for spec in specs
        ], []
        with tracking(parent_runs, workspace.runs.record), split_table(
            table, rule
        ) as split:
            scores = [
                row.asDict()
                for row in cross_validate(split.train, specs, n_folds).collect()
            ]
            for trial_no, parent_run in enumerate(parent_runs):
                fold_scores = [
                    score
                    for score in scores
                    if score["trial_no"] == trial_no and score["n_rows"]
                ]
                r2_scores = [score["r2_score"] for score in fold_scores]
                parent_run.metrics = {
                    "cv_r2_mean": fmean(r2_scores),
                    "cv_r2_std": pstdev(r2_scores),
                }
                child_runs += [
                    _build_fold_run(parent_run, score) for score in fold_scores
                ]
            workspace.runs.record(*child_runs)
    rows = [
        score
        | {
            "model_type": specs[score["trial_no"]].model_type,
            "fold_size": score["n_rows"],
        }
        for score in scores
    ]
    schema = "trial_no int, model_type string, fold int, fold_size bigint, r2_score double, rmse double"
    return create_local_df(workspace.spark, rows, schema)


def _build_fold_run(parent_run: Run, score: dict[str, Any]) -> Run:
    return parent_run.child(
        f"fold_{score['fold']}",
        params=parent_run.params
        | {"fold": score["fold"], "test_size": score["n_rows"]},
        metrics={name: score[name] for name in ("r2_score", "rmse")},
    )


def log_fold_scores(
    active_run: ActiveRun, spec: ModelSpec, train: Dataset, n_folds: int = 5
) -> Iterator[float]:
    """Cross-validate one fold at a time for live monitoring, logging each R2 as a ``cv_r2`` step before yielding it."""
    folds_df = with_fold(train.rows, train.columns.key, n_folds)
    for fold in range(n_folds):
        with Split.of(
            folds_df.withColumn("split", split_label(F.col("fold") == fold)),
            train.columns,
        ) as split:
            r2_score = evaluate(fit(spec, split.train), split.test)["r2_score"]
        active_run.log_point("cv_r2", r2_score, fold)
        yield r2_score


def grid_search(
    workspace: Workspace,
    table: DataFrame,
    model_type: str,
    param_grid: Mapping[str, Sequence[Any]],
    n_folds: int = 5,
    rule: SplitConfig = SplitConfig(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Cross-validate every combination in ``param_grid`` and refit the best one on the full training set.

    The refitted model is evaluated, saved and tracked. Ties go to the earlier combination, with the last parameter
    varying fastest. Per-fold scores are written to the ``fold_scores`` table. Returns one row per combination; only the
    best has test scores.
    """
    specs = grid(model_type, param_grid)
    spark = workspace.spark
    trials = [
        {
            "trial_no": trial_no,
            "params": {
                name: format_param_value(value) for name, value in spec.overrides
            },
        }
        for trial_no, spec in enumerate(specs)
    ]
    trials_df = create_local_df(
        spark, trials, "trial_no int, params map<string, string>"
    )
    scores_table = workspace.table("fold_scores")
    settings = {"specs": specs, "n_folds": n_folds, "rule": rule, "name": experiment}
    with workspace.execution("grid", **settings) as execution, split_table(
        table, rule
    ) as split:
        run = execution.run(experiment, f"grid_search_{model_type}")
        run.params = {"cv_folds": n_folds, "n_combinations": len(specs)}
        with workspace.runs.track(run):
            scores_table.replace(
                cross_validate(split.train, specs, n_folds).join(
                    broadcast(trials_df), "trial_no"
                )
            )
            ranking = sorted(
                rank_by_folds(scores_table.read()).collect(),
                key=lambda row: row.rank_no,
            )
            require_rows(len(ranking))
            run.metrics = {
                "cv_r2_mean": ranking[0].mean_r2,
                "cv_r2_std": ranking[0].std_r2,
            }
            workspace.train(run, specs[ranking[0].trial_no], split)
    if run.status != FINISHED:
        raise RuntimeError(
            f"The best combination could not be refitted. {run.tags['error']}"
        )

    rows = [
        trials[row.trial_no] | row.asDict() | {"train_size": run.params["train_size"]}
        for row in ranking
    ]
    rows[0] |= {"test_r2": run.metrics["r2_score"], "test_rmse": run.metrics["rmse"]}
    schema = """
        params map<string, string>, train_size bigint, mean_r2 double, std_r2 double, rank_no int,
        test_r2 double, test_rmse double"""
    return create_local_df(spark, rows, schema)


def check_reproducibility(
    table: DataFrame, specs: Sequence[ModelSpec], rule: SplitConfig = SplitConfig()
) -> DataFrame:
    """Train each model from scratch on the input and on a reordered, repartitioned copy, and compare the results."""
    spark, key = table.sparkSession, rule.columns.key
    shuffle_key = xxhash64(key, lit("again"))
    shuffled_df = table.repartition(
        limits.task_count(spark) + 1, shuffle_key
    ).sortWithinPartitions(shuffle_key)

    def check_model(spec: ModelSpec) -> dict[str, Any]:
        pred_dfs = run_concurrently(
            spark,
            lambda split: predictions(fit(spec, split.train), split.test),
            (original, shuffled),
        )
        union_df = materialize(
            pred_dfs[0]
            .withColumn("try_no", lit(0))
            .union(pred_dfs[1].withColumn("try_no", lit(1)))
        )
        scores = sorted(regression_metrics(union_df, ["try_no"]).collect())
        if not scores:
            return {
                "model_type": spec.model_type,
                "test_size": 0,
                "is_reproducible": True,
            }
        diff_df = union_df.groupBy(key).agg(
            (F.max("predicted") - F.min("predicted")).alias("gap")
        )
        (max_pred_diff,) = diff_df.agg(F.max("gap")).first()
        max_diff = max(
            max_pred_diff,
            *(
                abs(scores[0][col] - scores[1][col])
                for col in ("n_rows", "r2_score", "rmse")
            ),
        )
        return {
            "model_type": spec.model_type,
            "test_size": scores[0].n_rows,
            "r2_first": scores[0].r2_score,
            "r2_second": scores[1].r2_score,
            "max_abs_diff": max_pred_diff,
            "is_reproducible": max_diff < TOLERANCE,
        }

    with split_table(table, rule) as original, split_table(
        materialize(shuffled_df), rule
    ) as shuffled:
        rows = run_concurrently(spark, check_model, specs)
    schema = """
        model_type string, test_size bigint, r2_first double, r2_second double, max_abs_diff double,
        is_reproducible boolean"""
    return create_local_df(spark, rows, schema)


def score_with_best(
    runs: RunLog, experiment: str, rows: DataFrame, output: str
) -> DataFrame:
    """Score all rows, labelled or not, with the model from the experiment's best run and write the predictions."""
    model = load_model(
        runs.spark, f"{runs.best_with_model(experiment).artifact_uri}/model"
    )
    output_table = Table(runs.spark, output)
    output_table.replace(
        model.transform(rows).select(
            model.columns.key,
            lit(model.spec.model_type).alias("model_type"),
            "predicted",
        )
    )
    return output_table.read()
