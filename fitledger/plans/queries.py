"""End-to-end jobs that run with default settings against a directory of the project's tables.

Each job writes its models, run records and reports to a new temporary directory. The CLI uses a persistent one instead.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit, posexplode
from fitledger.models.catalog import ModelSpec
from fitledger.monitoring.monitor import JobMonitor
from fitledger.operators.metrics import METRICS
from fitledger.operators.profile import DataQualityError
from fitledger.plans import chains, configured, releases, selection, sweeps, training
from fitledger.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from fitledger.session import new_scratch_path
from fitledger.sources.schemas import KEY_COLUMN, load, table_path
from fitledger.tracking.registry import EXCLUSIVE_STAGES, ModelRegistry

logger = logging.getLogger(__name__)


def _create_temp_workspace(spark: SparkSession, label: str) -> Workspace:
    return Workspace(spark, new_scratch_path(spark, label))


def forest_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the data, train and evaluate the standard random forest, and save the model, metrics and run record."""
    return training.train_and_record(
        _create_temp_workspace(spark, "forest"), table_path(data_dir, "tracts")
    )


def forest_command_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and rank features by importance, like ``fitledger forest`` with default options."""
    return training.train_and_explain(
        _create_temp_workspace(spark, "forest"), table_path(data_dir, "tracts")
    )


def monitored_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monitored training in strict mode, rerun it skipping invalid rows, and return both runs' stage history."""
    monitor = JobMonitor(spark, new_scratch_path(spark, "monitor"))
    for run_key, skip_unusable in (("1", False), ("2", True)):
        try:
            training.train_monitored(
                monitor, table_path(data_dir, "tracts"), run_key, skip_unusable
            )
        except DataQualityError as error:
            logger.warning("Run %s failed: %s", run_key, error)
    stages_df = monitor.history.read().select(
        "run_key", "status", posexplode("stages").alias("place", "stage")
    )
    return stages_df.select(
        col("run_key").cast("int").alias("run_no"),
        (col("place") + 1).alias("stage_no"),
        "stage.stage_name",
        col("stage.status").alias("stage_status"),
        col("status").alias("run_status"),
        explode_outer("stage.metrics").alias("metric", "metric_value"),
        *("stage.error_message", "stage.duration_seconds"),
    )


def configured_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ``linear_comparison`` preset: ridge regression with 5-fold cross-validation."""
    data_path = table_path(data_dir, "tracts")
    result_df = configured.train_configured(
        spark,
        new_scratch_path(spark, "configured"),
        data_path,
        "linear_comparison",
        [f"data.raw_path={data_path}"],
    )
    return result_df.drop("job_no", "settings", "top_features", "features")


def multirun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train ridge and lasso at three regularization strengths, each with and without cross-validation."""
    data_path = table_path(data_dir, "tracts")
    param_grid = [
        "model=ridge,lasso",
        "model.alpha=0.1,1,10",
        "training.cross_validation=true,false",
    ]
    results_df = configured.train_multirun(
        spark,
        new_scratch_path(spark, "multirun"),
        data_path,
        overrides=[f"data.raw_path={data_path}", *param_grid],
    )
    return results_df.select(
        *("job_no", "model_type"),
        col("settings")["model.alpha"].cast("double").alias("alpha"),
        col("settings")["training.cross_validation"]
        .cast("boolean")
        .alias("cross_validation"),
        *("cv_r2_mean", "r2_score", "rmse"),
    )


def parallel_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and rank the 19 standard models on one saved train/test split."""
    results_df = sweeps.parallel_sweep(
        _create_temp_workspace(spark, "sweep"), load(spark, data_dir, "tracts")
    )
    return results_df.select(
        "run_name",
        "model_family",
        "status",
        "test_size",
        *METRICS,
        "rank_no",
        "best_in_family",
    )


def tracked_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and track the 19 standard models, and return their test predictions and prediction errors."""
    return sweeps.tracked_sweep(
        _create_temp_workspace(spark, "tracked-sweep"), load(spark, data_dir, "tracts")
    )


def demo_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quick tracked comparison of four standard models and flag the best one."""
    results_df = sweeps.compare_models(
        _create_temp_workspace(spark, "comparison"), load(spark, data_dir, "tracts")
    )
    is_best = col("rank_no").eqNullSafe(1).alias("is_best")
    return results_df.select(
        "run_name", "train_size", "test_size", "r2_score", "rmse", "mae", is_best
    )


def cross_validate_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four linear models on the same five folds, logging the scores as nested runs."""
    specs = [
        ModelSpec.of("linear_regression"),
        ModelSpec.of("ridge", alpha=10.0),
        ModelSpec.of("lasso", alpha=0.1),
        ModelSpec.of("elastic_net", alpha=0.5, l1_ratio=0.5),
    ]
    scores_df = selection.cross_validate_tracked(
        _create_temp_workspace(spark, "folds"), load(spark, data_dir, "tracts"), specs
    )
    return scores_df.select("model_type", "fold", "fold_size", "r2_score", "rmse")


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cross-validated grid search over random forest depth and tree count; ties go to the simpler model."""
    param_grid = {"max_depth": (5, 10, 15), "n_estimators": (50, 100, 200)}
    results_df = selection.grid_search(
        _create_temp_workspace(spark, "grid"),
        load(spark, data_dir, "tracts"),
        "random_forest",
        param_grid,
    )
    param_cols = [
        col("params")[name].cast("int").alias(name)
        for name in ("n_estimators", "max_depth")
    ]
    return results_df.select(*param_cols, "*").drop("params")


def grid_search_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cross-validated grid search over the k-NN neighbour count and weighting."""
    param_grid = {"n_neighbors": (3, 5, 10), "weights": ("uniform", "distance")}
    results_df = selection.grid_search(
        _create_temp_workspace(spark, "grid"),
        load(spark, data_dir, "tracts"),
        "knn",
        param_grid,
    )
    return results_df.select(
        col("params.n_neighbors").cast("int").alias("n_neighbors"),
        *("params.weights", "mean_r2", "std_r2", "rank_no", "test_r2"),
    )


def preprocessed_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a ridge pipeline that encodes ``rad`` and scales the other features; score all rows with the saved model."""
    tracts_df = load(spark, data_dir, "tracts")
    param_grid = {"alpha": (0.1, 1.0, 10.0)}
    tuned = chains.tune_chain(
        _create_temp_workspace(spark, "chain"),
        tracts_df,
        "ridge",
        param_grid,
        categorical=["rad"],
    )
    best_trial_cols = {
        "alpha": lit(tuned.model.spec.params["alpha"]),
        "cv_r2_mean": lit(tuned.cv_r2_mean),
    }
    return (
        tuned.model.transform(tracts_df)
        .select(KEY_COLUMN, "predicted")
        .withColumns(best_trial_cols)
    )


def reproducibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that six model types produce the same predictions regardless of row order and partitioning."""
    model_types = (
        "gradient_boosting",
        "extra_trees",
        "random_forest",
        "decision_tree",
        "lasso",
        "ridge",
    )
    return selection.check_reproducibility(
        load(spark, data_dir, "tracts"), list(map(ModelSpec.of, model_types))
    )


def score_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and track three regularized linear models, then score the full table with the best saved model."""
    workspace = _create_temp_workspace(spark, "scoring")
    tracts_df = load(spark, data_dir, "tracts")
    sweeps.compare_models(
        workspace,
        tracts_df,
        {name: ModelSpec.of(name) for name in ("ridge", "lasso", "elastic_net")},
    )
    return selection.score_with_best(
        workspace.runs, DEFAULT_EXPERIMENT, tracts_df, f"{workspace.folder}/predictions"
    )


def model_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a ridge model, promote a random forest and roll back, scoring each active stage after every release."""
    workspace = _create_temp_workspace(spark, "releases")
    tracts_df = load(spark, data_dir, "tracts")
    model_name = DEFAULT_EXPERIMENT
    registry = ModelRegistry(spark, f"{workspace.folder}/registry")
    scored_dfs = []
    specs = ModelSpec.of("ridge", alpha=1.0), training.STANDARD_FOREST
    ridge, forest = releases.train_versions(
        workspace, registry, model_name, tracts_df, specs
    )
    transitions = (
        {"Production": ridge, "Staging": forest},
        {"Production": forest},
        {"Production": ridge},
    )
    for release_no, version_by_stage in enumerate(transitions, 1):
        for stage, version_no in version_by_stage.items():
            registry.move(model_name, version_no, stage)
        active_stages_df = (
            registry.versions.read()
            .filter(col("stage").isin(*EXCLUSIVE_STAGES))
            .select("stage")
        )
        for (stage,) in active_stages_df.collect():
            output_path = f"{workspace.folder}/predictions/{release_no}/{stage}"
            scored_df = releases.score_released(
                registry, workspace.runs, model_name, stage, tracts_df, output_path
            )
            scored_dfs.append(
                scored_df.select(
                    lit(release_no).alias("release_no"), lit(stage).alias("stage"), "*"
                )
            )
    return reduce(DataFrame.union, scored_dfs)
