"""Queries over the run, prediction and registry tables in a data directory.

The directory is treated as read-only. Jobs that modify a stored table work on a copy in a new scratch directory.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fitledger.session import new_scratch_path
from fitledger.sources.schemas import load
from fitledger.tracking import (
    documents,
    filters,
    points,
    predictions,
    rankings,
    registry,
    reruns,
    summaries,
)
from fitledger.tracking.artifacts import ArtifactStore
from fitledger.tracking.fields import FINISHED
from fitledger.tracking.run_log import RunLog

RECENT_GOOD_FORESTS = rankings.RunFilter(
    status=FINISHED,
    metrics=[("r2_score", ">", 0.8), ("rmse", "<", 3.5)],
    params={"model_type": "random_forest"},
    tags={"environment": "development"},
    started_within=timedelta(days=30),
)
SAVED_FILTERS = (
    "metrics.r2_score > 0.8 AND metrics.rmse < 3.5",
    "params.n_estimators >= '100'",
    "tags.environment != 'development' and attributes.status = 'FINISHED'",
    "attributes.start_time > 1747699200000 AND metrics.mape<=2e1",
    "attributes.run_name = 'ridge_alpha=1.0'",
    "tags.note != 'a AND b'",
)


def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top ten development random forests of the last 30 days with R2 > 0.8 and RMSE < 3.5."""
    return rankings.search(load(spark, data_dir, "runs"), RECENT_GOOD_FORESTS)


def search_by_filter_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs matching each of the six saved filter strings, ranked by R2 within their experiment."""
    return filters.search_by_text(load(spark, data_dir, "runs"), SAVED_FILTERS)


def runs_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each experiment and run name."""
    return rankings.get_latest_runs_by_name(load(spark, data_dir, "runs"))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top five runs with their overall rank."""
    return rankings.leaderboard(load(spark, data_dir, "runs"))


def best_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run per experiment and model family (linear, tree or other)."""
    return rankings.best_per_family(
        load(spark, data_dir, "runs"), load(spark, data_dir, "model_catalog")
    )


def compare_top_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's top ten runs with common metrics and parameters as columns."""
    return rankings.build_run_comparison(
        load(spark, data_dir, "runs"),
        metrics=["r2_score", "rmse", "mae"],
        params=["model_type", "alpha", "n_estimators", "max_depth", "learning_rate"],
    )


def compare_run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters of each experiment's top ten runs and flag those that vary."""
    return rankings.compare_params(load(spark, data_dir, "runs"))


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all finished runs by R2 and flag each experiment's best R2, RMSE and MAE."""
    return rankings.comparison_table(load(spark, data_dir, "runs"))


def prune_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs outside each experiment's top ten, as a dry run of ``rankings.prune``."""
    return rankings.get_runs_to_prune(load(spark, data_dir, "runs"))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts and best, worst and average scores per experiment."""
    return summaries.experiment_summary(load(spark, data_dir, "runs"))


def grade_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign quality bands and an overfitting flag to every finished run."""
    return summaries.assign_quality_bands(load(spark, data_dir, "runs"))


def enrich_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each run with its model family, description, duration and prediction throughput."""
    return summaries.enrich(
        load(spark, data_dir, "runs"), load(spark, data_dir, "model_catalog")
    )


def family_r2_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of R2 per model family."""
    return summaries.family_quartiles(
        load(spark, data_dir, "runs"), load(spark, data_dir, "model_catalog")
    )


def child_run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up child run scores by parent run."""
    return summaries.child_rollup(load(spark, data_dir, "runs"))


def nested_run_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its root run and the best run in its tree."""
    return summaries.run_trees(load(spark, data_dir, "runs"))


def best_run_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best and worst run per metric, with the best run's model URI."""
    return registry.best_and_worst_runs(
        load(spark, data_dir, "runs"), load(spark, data_dir, "model_versions")
    )


def latest_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered model's latest version and the R2 of its source run."""
    return registry.latest_versions(
        load(spark, data_dir, "model_versions"), load(spark, data_dir, "runs")
    )


def deployed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current Staging and Production versions with their model URIs."""
    return registry.deployed_versions(
        load(spark, data_dir, "model_versions"), load(spark, data_dir, "runs")
    )


def register_best_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each experiment's best run as the next version of its model and return the updated registry."""
    return _registry_copy(spark, data_dir).register_best(
        load(spark, data_dir, "runs"), execution="first"
    )


def apply_stage_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending stage transition requests and return each version's old and new stage."""
    return _registry_copy(spark, data_dir).apply_requests(
        load(spark, data_dir, "stage_requests")
    )


def _registry_copy(spark: SparkSession, data_dir: str) -> registry.ModelRegistry:
    scratch_registry = registry.ModelRegistry(
        spark, new_scratch_path(spark, "registry")
    )
    scratch_registry.adopt(load(spark, data_dir, "model_versions"))
    return scratch_registry


def merge_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metrics after merging in the latest logged points."""
    runs = load(spark, data_dir, "runs")
    metric_points = load(spark, data_dir, "metric_points")
    return points.merge_into_runs(
        runs, metric_points, new_scratch_path(spark, "merged-runs")
    )


def export_run_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run as a JSON document and read it back with its parameter, metric and tag counts."""
    output_dir = new_scratch_path(spark, "run-documents")
    documents.write_documents(load(spark, data_dir, "runs"), output_dir)
    return documents.read_documents(spark, output_dir).selectExpr(
        "run_id",
        "document",
        "size(params) AS n_params",
        "size(metrics) AS n_metrics",
        "size(tags) AS n_tags",
    )


def attach_run_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import job output files as run artifacts and list the artifacts read back for each run."""
    store = ArtifactStore(RunLog(spark, new_scratch_path(spark, "tracking")))
    store.import_files(load(spark, data_dir, "report_files"))
    return store.listing().drop("run_id")


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return per-prediction errors, stored so that each run can be read and replaced independently."""
    return predictions.store_errors(
        load(spark, data_dir, "predictions"), new_scratch_path(spark, "errors")
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2, RMSE, MAE and MAPE for each run from its stored predictions."""
    return predictions.metrics_by_run(load(spark, data_dir, "predictions"))


def compare_rerun_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rerun reproduced the previous run's predictions."""
    return reruns.compare_predictions(
        load(spark, data_dir, "runs"), load(spark, data_dir, "predictions")
    )


def rerun_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters and metrics that differ between each rerun and the previous run."""
    return reruns.compare_records(load(spark, data_dir, "runs"))


def prediction_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hash of each run's predictions and the lowest run id with identical predictions."""
    return reruns.prediction_fingerprints(load(spark, data_dir, "predictions"))


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction errors by model family, road access class and river frontage."""
    tables = (
        load(spark, data_dir, name)
        for name in ("predictions", "tracts", "runs", "model_catalog")
    )
    return predictions.errors_by_segment(*tables)


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's residuals by predicted-value bin."""
    return predictions.residual_profile(load(spark, data_dir, "predictions"))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error per model type."""
    return predictions.error_quantiles(
        load(spark, data_dir, "predictions"), load(spark, data_dir, "runs")
    )
