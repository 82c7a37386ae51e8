"""Model sweeps on a single train/test split. Models are submitted concurrently, each in its own scheduler pool.

Related models share one fit, so each reports the training time of the whole group.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    min_by,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from fitledger.functions.text import fixed, markdown_header, markdown_row
from fitledger.models.base import RegressionModel
from fitledger.models.catalog import ModelSpec
from fitledger.models.data import Dataset, Split, SplitConfig, split_table, store_split
from fitledger.models.fitted import TreeModel
from fitledger.models.fitting import predictions
from fitledger.operators.metrics import (
    METRIC_COLUMNS,
    METRICS,
    regression_metrics,
    with_errors,
)
from fitledger.operators.profile import content_hash
from fitledger.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from fitledger.session import create_local_df, run_concurrently
from fitledger.tracking.fields import (
    FINISHED,
    best_first_order,
    is_finished,
    metric,
    model_type,
)
from fitledger.tracking.run_log import Run

MAX_CONCURRENT_FITS = 8
# Default sweep: seven linear models, nine tree-based models and three others.
STANDARD_SWEEP = (
    ModelSpec.of("linear_regression"),
    ModelSpec.of("ridge", alpha=0.1),
    ModelSpec.of("ridge", alpha=1.0),
    ModelSpec.of("ridge", alpha=10.0),
    ModelSpec.of("lasso", alpha=0.1),
    ModelSpec.of("elastic_net", alpha=0.5, l1_ratio=0.5),
    ModelSpec.of("huber", epsilon=1.35),
    ModelSpec.of("decision_tree", max_depth=5),
    ModelSpec.of("decision_tree", max_depth=10),
    ModelSpec.of("random_forest", n_estimators=100, max_depth=10),
    ModelSpec.of("random_forest", n_estimators=200, max_depth=15),
    ModelSpec.of("extra_trees", n_estimators=100, max_depth=10),
    ModelSpec.of("gradient_boosting", n_estimators=100, learning_rate=0.1),
    ModelSpec.of("gradient_boosting", n_estimators=200, learning_rate=0.05),
    ModelSpec.of("adaboost", n_estimators=50, learning_rate=1.0),
    ModelSpec.of("bagging", n_estimators=20),
    ModelSpec.of("svr", kernel="rbf", C=1.0),
    ModelSpec.of("knn", n_neighbors=5, weights="uniform"),
    ModelSpec.of("knn", n_neighbors=10, weights="distance"),
)
QUICK_COMPARISON = {
    "Ridge_alpha_1.0": ModelSpec.of("ridge", alpha=1.0),
    "Lasso_alpha_0.1": ModelSpec.of("lasso", alpha=0.1),
    "RandomForest_n100_d10": ModelSpec.of(
        "random_forest", n_estimators=100, max_depth=10
    ),
    "GradientBoosting_n100": ModelSpec.of(
        "gradient_boosting", n_estimators=100, max_depth=3
    ),
}
RESULT_COLUMNS = f"""
    run_name string, model_family string, status string, train_size bigint, test_size bigint, {METRIC_COLUMNS},
    train_time_seconds double, error string, rank_no int, best_in_family boolean"""


def parallel_sweep(
    workspace: Workspace,
    table: DataFrame,
    specs: Sequence[ModelSpec] = STANDARD_SWEEP,
    rule: SplitConfig = SplitConfig(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Fit and rank all models on one saved split, then publish the results, report, best model and a summary run.

    The summary run is logged when the sweep starts. A failed fit produces a result row containing its error. After an
    interruption or failure, rerunning with the same settings and data fits only the unfinished models.
    """
    with workspace.execution(
        "sweep", data=content_hash(table), specs=specs, rule=rule, name=experiment
    ) as execution:
        pending = [spec for spec in specs if not execution.has_done(spec.run_name)]

        def run_trial(spec: ModelSpec) -> dict[str, Any]:
            run = execution.run(experiment, spec.run_name)
            return execution.step(
                spec.run_name,
                lambda: _run_to_result(
                    workspace.train(
                        run, spec, split, among=_get_batch_for_spec(spec, pending)
                    )
                ),
                is_done=lambda result: result["status"] == FINISHED,
            )

        summary_run = execution.run(
            experiment, "sweep_summary", params={"n_models": len(specs)}
        )
        with workspace.runs.track(summary_run):
            with Split.of(
                store_split(table, f"{workspace.folder}/split", rule), rule.columns
            ) as split:
                results = run_concurrently(
                    workspace.spark,
                    run_trial,
                    _sort_by_cost_desc(specs),
                    MAX_CONCURRENT_FITS,
                )
            execution.has_work_left = any(
                result["status"] != FINISHED for result in results
            )
            return _publish(workspace, _rank_results(results, "run_name"), summary_run)


def _publish(
    workspace: Workspace, ranked_results: list[dict[str, Any]], summary_run: Run
) -> DataFrame:
    results_df = create_local_df(workspace.spark, ranked_results, RESULT_COLUMNS)
    workspace.table("results").replace(results_df.coalesce(1))
    stats = _build_report(results_df).first()
    workspace.write_text("report.md", stats.report)

    summary_run.params["best_model"] = stats.best_model
    summary_run.metrics = {
        name: stats[name] for name in ("mean_r2", "std_r2", "best_r2", "worst_r2")
    }
    if stats.best_model is not None:
        model_path = workspace.models.save(
            "best", workspace.models.load(stats.best_model)
        )
        summary_run.artifact_uri, summary_run.metrics["r2_score"] = (
            model_path.removesuffix("/model"),
            stats.best_r2,
        )
    return results_df


def tracked_sweep(
    workspace: Workspace,
    table: DataFrame,
    specs: Sequence[ModelSpec] = STANDARD_SWEEP,
    rule: SplitConfig = SplitConfig(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Train each model, save its run record, model artifact and predictions table, and write a summary CSV.

    Runs are logged as they start. A failed run is recorded without stopping the sweep. After an interruption or
    failure, rerunning with the same settings and data skips finished runs. Returns the predictions and prediction
    errors of all finished runs.
    """

    def run_trial(spec: ModelSpec) -> None:
        def write_and_evaluate_predictions(
            model: RegressionModel, test: Dataset
        ) -> dict[str, Any]:
            output_table = workspace.table(f"predictions/{spec.run_name}")
            output_table.replace(with_errors(predictions(model, test)))
            if isinstance(model, TreeModel):
                workspace.write_json(
                    f"importances/{spec.run_name}.json", model.importances()
                )
            return (
                regression_metrics(output_table.read())
                .withColumnRenamed("n_rows", "test_size")
                .first()
                .asDict()
            )

        workspace.train_tracked(
            runs[spec],
            spec,
            split,
            score=write_and_evaluate_predictions,
            among=_get_batch_for_spec(spec, pending),
        )

    def read_finished_runs() -> DataFrame:
        return workspace.runs.read().filter(
            col("run_id").isin([run.run_id for run in runs.values()]) & is_finished()
        )

    def get_finished_run_names() -> set[str]:
        return {
            row.run_name for row in read_finished_runs().select("run_name").collect()
        }

    with workspace.execution(
        "tracked", data=content_hash(table), specs=specs, rule=rule, name=experiment
    ) as execution:
        tags = {"experiment_type": "model_comparison"}
        runs = {
            spec: execution.run(experiment, spec.run_name, tags=dict(tags))
            for spec in specs
        }
        with Split.of(
            store_split(table, f"{workspace.folder}/split", rule), rule.columns
        ) as split:
            finished_names = get_finished_run_names()
            pending = [
                spec
                for spec in _sort_by_cost_desc(specs)
                if spec.run_name not in finished_names
            ]
            run_concurrently(workspace.spark, run_trial, pending, MAX_CONCURRENT_FITS)
        finished_names = get_finished_run_names()
        execution.has_work_left = len(finished_names) < len(runs)
        metric_cols = [
            *map(metric, METRICS),
            metric("train_time_seconds").alias("train_time"),
        ]
        results_df = (
            read_finished_runs()
            .select("run_id", "run_name", model_type(), *metric_cols)
            .orderBy(*best_first_order("r2_score"))
        )
        workspace.table("results_summary", "csv").replace(results_df.drop("run_id"))

    schema = (
        f"run_name string, {rule.columns.key} bigint, actual double, predicted double"
    )
    dfs = (
        workspace.table(f"predictions/{name}").read().withColumn("run_name", lit(name))
        for name in finished_names
    )
    return reduce(
        DataFrame.unionByName,
        dfs,
        with_errors(create_local_df(workspace.spark, [], schema)),
    )


def compare_models(
    workspace: Workspace,
    table: DataFrame,
    specs: Mapping[str, ModelSpec] = QUICK_COMPARISON,
    rule: SplitConfig = SplitConfig(),
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Train, save and track the named models, then rank them by R2, breaking ties by their order in ``specs``."""

    def train_model(run: Run) -> Run:
        spec = specs[run.run_name]
        return workspace.train_tracked(
            run, spec, split, among=_get_batch_for_spec(spec, specs.values())
        )

    with workspace.execution(
        "comparison", specs=specs, rule=rule, name=experiment
    ) as execution:
        runs = [
            execution.run(experiment, name, tags={"place": str(index)})
            for index, name in enumerate(specs)
        ]
        with split_table(table, rule) as split:
            run_concurrently(workspace.spark, train_model, runs, MAX_CONCURRENT_FITS)
    results = [_run_to_result(run) | {"place": index} for index, run in enumerate(runs)]
    return create_local_df(
        workspace.spark, _rank_results(results, "place"), RESULT_COLUMNS
    )


def _sort_by_cost_desc(specs: Iterable[ModelSpec]) -> list[ModelSpec]:
    """Sort specs by descending estimated cost so that large ensembles start first and do not become stragglers."""
    return sorted(
        specs,
        key=lambda spec: -spec.params.get(
            "n_estimators", 100 if spec.model_type == "svr" else 1
        ),
    )


def _get_batch_for_spec(
    spec: ModelSpec, specs: Iterable[ModelSpec]
) -> tuple[ModelSpec, ...]:
    return next(
        (
            batch
            for batch in batched(_sort_by_cost_desc(specs), MAX_CONCURRENT_FITS)
            if spec in batch
        ),
        (),
    )


def _run_to_result(run: Run) -> dict[str, Any]:
    metadata = {
        "run_name": run.run_name,
        "model_family": run.tags["algorithm_family"],
        "status": run.status,
    }
    split_sizes = {name: run.params.get(name) for name in ("train_size", "test_size")}
    return metadata | split_sizes | run.metrics | {"error": run.tags.get("error")}


def _rank_results(
    results: list[dict[str, Any]], tiebreaker: str
) -> list[dict[str, Any]]:
    """Assign ``rank_no`` by descending R2, skipping results without one, and flag the best in each model family."""
    scored = [result for result in results if result.get("r2_score") is not None]
    best_by_family = {}
    for rank_no, result in enumerate(
        sorted(scored, key=lambda result: (-result["r2_score"], result[tiebreaker])), 1
    ):
        result["rank_no"] = rank_no
        best_by_family.setdefault(result["model_family"], result)
    return [
        result
        | {"best_in_family": best_by_family.get(result["model_family"]) is result}
        for result in results
    ]


def _build_report(results_df: DataFrame) -> DataFrame:
    """Aggregate the sweep results into one row with summary statistics and a Markdown ``report`` column."""
    line = markdown_row(
        *map(col, ("rank_no", "run_name", "model_family")),
        fixed("r2_score", 4),
        fixed("rmse", 3),
    )

    def build_section(title: str, condition: Column) -> list[Column]:
        lines = sort_array(
            collect_list(when(condition, struct("rank_no", line.alias("line"))))
        ).line
        return [
            lit(f"\n## {title}\n"),
            markdown_header("Rank", "Run", "Family", "R2", "RMSE"),
            lines,
        ]

    agg_fns = {
        "mean_r2": avg,
        "std_r2": stddev_samp,
        "best_r2": F.max,
        "worst_r2": F.min,
    }
    report = concat_ws(
        "\n",
        lit("# Model sweep\n"),
        markdown_header(
            "Models", "Failed", "Mean R2", "Sample deviation", "Best R2", "Worst R2"
        ),
        markdown_row(
            count("*"),
            count("error"),
            *(fixed(agg_fn("r2_score"), 4) for agg_fn in agg_fns.values()),
        ),
        *build_section("Top five", col("rank_no") <= 5),
        *build_section("Best of each family", col("best_in_family")),
        lit(""),
    )
    return results_df.agg(
        *(agg_fn("r2_score").alias(name) for name, agg_fn in agg_fns.items()),
        min_by("run_name", "rank_no").alias("best_model"),
        report.alias("report"),
    )
