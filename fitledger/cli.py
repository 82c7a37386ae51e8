"""Tabular regression and run analytics on Spark. Paths can be on any file system that Spark can access."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, desc

from fitledger.configs.presets import DEFAULTS, PRESETS, Configuration, validate
from fitledger.configs.sweeps import COUNT_COLUMNS, compare_sweeps, surplus_settings
from fitledger.models.catalog import CATALOG, catalog_frame
from fitledger.models.data import SplitConfig, split_table
from fitledger.models.store import ModelStore, fit_or_load
from fitledger.monitoring.history_files import import_history
from fitledger.monitoring.monitor import JobMonitor
from fitledger.monitoring.notifications import write_failure_reports
from fitledger.monitoring.reports import write_reports
from fitledger.operators.metrics import METRIC_COLUMNS, regression_metrics
from fitledger.operators.splits import DEFAULT_SEED, DEFAULT_TEST_FRACTION
from fitledger.plans import (
    chains,
    configured,
    releases,
    selection,
    submitted,
    sweeps,
    training,
)
from fitledger.plans.workspace import DEFAULT_EXPERIMENT, Workspace
from fitledger.queries import all_queries
from fitledger.session import build_session, create_local_df
from fitledger.sources import ingest
from fitledger.sources.feature_tables import read_feature_table
from fitledger.sources.formats import read_table, write_table
from fitledger.sources.raw_files import read_source_files
from fitledger.sources.report_files import read_report_files
from fitledger.sources.schemas import SCHEMAS
from fitledger.sources.stored import Table
from fitledger.sources.versions import VERSION_COLUMNS, VersionStore
from fitledger.streaming import jobs
from fitledger.streaming.digests import DailyDigests
from fitledger.streaming.folders import StreamFolders
from fitledger.tracking.artifacts import ArtifactStore
from fitledger.tracking.filters import parse_filter, search_by_text
from fitledger.tracking.rankings import param_table, prune
from fitledger.tracking.registry import STAGES, ModelRegistry
from fitledger.tracking.run_log import Run, RunLog, utc_now

logger = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict[str, Any]]

DATA_OPTION = "--data", {
    "required": True,
    "help": "the feature table, ending in .csv, .parquet or .json",
}
OUTPUT_OPTION = "--output", {"required": True, "help": "the folder to write to"}
SOURCES_OPTION = "--sources", {
    "required": True,
    "help": "a Parquet table of downloaded files, or a folder of them",
}
REPORT_FILES_OPTION = "--files", {
    "required": True,
    "help": "a Parquet table of report files, or a folder of them",
}
TRACKING_OPTION = "--tracking", {
    "required": True,
    "help": "the tracking folder that a training job wrote",
}
REGISTRY_OPTION = "--registry", {
    "required": True,
    "help": "the folder of the model registry",
}
MODEL_NAME_OPTION = "--name", {
    "default": DEFAULT_EXPERIMENT,
    "help": "the name of the registered model",
}
STAGE_OPTION = "--stage", {"choices": STAGES, "default": "Production"}
EXPERIMENT_OPTION = "--experiment", {"default": DEFAULT_EXPERIMENT}
OVERRIDES_OPTION = "overrides", {
    "nargs": "*",
    "metavar": "setting=value",
    "help": "for example model=ridge model.alpha=0.1",
}
RANKING_OPTIONS = ("--metric", {"default": "r2_score"}), (
    "--ascending",
    {"action": "store_true", "help": "lower is better"},
)
GRID_OPTIONS = (
    ("--folds", {"type": int, "default": 5}),
    ("model", {"choices": CATALOG}),
    ("axes", {"nargs": "+", "metavar": "param=value,value"}),
)
VERSION_STORE_OPTION = "--store", {
    "required": True,
    "help": "the folder that holds the versions",
}
STREAM_JOBS = {
    "events": jobs.ingest_events,
    "alerts": jobs.raise_failure_alerts,
    "event-counts": jobs.count_events,
    "attempts": jobs.pair_attempts,
    "workflow-runs": jobs.follow_dag_runs,
    "metric-points": jobs.follow_metric_points,
    "predictions": jobs.follow_predictions,
}
STREAM_OPTIONS = (
    (
        "--input",
        {
            "required": True,
            "help": "the folder in which files arrive: JSON for alerts, otherwise Parquet",
        },
    ),
    OUTPUT_OPTION,
    (
        "--checkpoint",
        {"required": True, "help": "the folder in which the stream keeps its progress"},
    ),
    ("--files-per-batch", {"type": int, "default": StreamFolders.files_per_batch}),
    (
        "--poll",
        {
            "metavar": "INTERVAL",
            "help": "keep running and look for files this often, such as '1 minute'",
        },
    ),
)

_commands: dict[str, tuple[Handler, Sequence[Option]]] = {}


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _commands[name] = handler, options
        return handler

    return register


@_command(
    "ingest",
    SOURCES_OPTION,
    OUTPUT_OPTION,
    ("--force", {"action": "store_true", "help": "write finished datasets again"}),
)
def _ingest(spark: SparkSession, given: Namespace) -> DataFrame:
    """Write each dataset as space-delimited text, using its first source that yields data."""
    return ingest.ingest_datasets(
        read_source_files(spark, given.sources), given.output, given.force
    )


@_command(
    "record-version",
    VERSION_STORE_OPTION,
    ("folder", {}),
    ("name", {"help": "a name that no version has yet"}),
)
def _record_version(spark: SparkSession, given: Namespace) -> DataFrame:
    """Snapshot a folder as a new version and list all versions."""
    store = VersionStore(spark, given.store)
    store.record(given.folder, given.name)
    return create_local_df(
        spark, (version._asdict() for version in store.versions()), VERSION_COLUMNS
    )


@_command("compare-versions", VERSION_STORE_OPTION, ("old", {}), ("new", {}))
def _compare_versions(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the files that were added, deleted or modified between two versions."""
    return (
        VersionStore(spark, given.store)
        .compare(given.old, given.new)
        .filter("change_type != 'unchanged'")
    )


@_command(
    "restore-version",
    VERSION_STORE_OPTION,
    ("name", {}),
    ("folder", {"help": "a new or empty folder"}),
)
def _restore_version(spark: SparkSession, given: Namespace) -> None:
    """Restore the files of a version, byte for byte."""
    logger.info(
        "Restored %d files.",
        VersionStore(spark, given.store).restore(given.name, given.folder),
    )


@_command("baseline", SOURCES_OPTION, OUTPUT_OPTION)
def _train_baseline(spark: SparkSession, given: Namespace) -> DataFrame:
    """Validate raw text files and fit a least-squares baseline on those that pass."""
    return training.train_baseline_from_files(
        Workspace(spark, given.output), read_source_files(spark, given.sources)
    )


@_command(
    "forest",
    DATA_OPTION,
    OUTPUT_OPTION,
    ("--n-estimators", {"type": int, "default": 100}),
    ("--max-depth", {"type": int, "default": 10, "help": "0 means unlimited"}),
    ("--min-samples-split", {"type": int, "default": 5}),
    ("--min-samples-leaf", {"type": int, "default": 2}),
    ("--test-size", {"type": float, "default": DEFAULT_TEST_FRACTION}),
    ("--random-state", {"type": int, "default": DEFAULT_SEED}),
)
def _train_forest(spark: SparkSession, given: Namespace) -> DataFrame:
    """Train a random forest, log parameters and metrics as files, and rank the features."""
    param_names = (
        "n_estimators",
        "min_samples_split",
        "min_samples_leaf",
        "random_state",
    )
    params = {name: getattr(given, name) for name in param_names} | {
        "max_depth": given.max_depth or None
    }
    split_config = SplitConfig(test_share=given.test_size, seed=given.random_state)
    spec = training.STANDARD_FOREST.with_params(**params)
    return training.train_and_explain(
        Workspace(spark, given.output), given.data, spec, split_config
    )


@_command("pipeline", DATA_OPTION, OUTPUT_OPTION, EXPERIMENT_OPTION)
def _run_pipeline(spark: SparkSession, given: Namespace) -> DataFrame:
    """Validate, train, evaluate and record the standard random forest, resuming if interrupted."""
    return training.train_and_record(
        Workspace(spark, given.output), given.data, experiment=given.experiment
    )


@_command(
    "train",
    OUTPUT_OPTION,
    (
        "--data",
        {
            "default": DEFAULTS["data.raw_path"],
            "help": "used if data.raw_path does not exist",
        },
    ),
    ("--preset", {"choices": PRESETS}),
    (
        "--multirun",
        {
            "action": "store_true",
            "help": "train every combination of comma-separated values",
        },
    ),
    OVERRIDES_OPTION,
)
def _train(spark: SparkSession, given: Namespace) -> DataFrame:
    """Train from defaults, a preset and overrides, with optional cross-validation."""
    train_fn = (
        configured.train_multirun if given.multirun else configured.train_configured
    )
    return train_fn(
        spark, given.output, given.data, given.preset, given.overrides
    ).drop("settings", "features")


@_command(
    "cached",
    DATA_OPTION,
    ("--cache", {"required": True, "help": "the folder of the model cache"}),
    OVERRIDES_OPTION,
)
def _train_cached(spark: SparkSession, given: Namespace) -> DataFrame:
    """Train a model unless one is already cached for the same settings and data."""
    validate(spark, [config := Configuration.compose(overrides=given.overrides)])
    result = fit_or_load(
        ModelStore(spark, given.cache),
        config.spec,
        read_feature_table(spark, given.data),
        config.split_rule,
    )
    return create_local_df(
        spark,
        [result._asdict() | result.metrics],
        f"source string, cache_key string, {METRIC_COLUMNS}",
    )


@_command(
    "monitored",
    DATA_OPTION,
    OUTPUT_OPTION,
    ("--run-key", {"required": True}),
    ("--skip-unusable", {"action": "store_true"}),
)
def _train_monitored(spark: SparkSession, given: Namespace) -> None:
    """Train in named stages, recording them in the job history and emitting notifications."""
    training.train_monitored(
        JobMonitor(spark, given.output), given.data, given.run_key, given.skip_unusable
    )


@_command(
    "sweep",
    DATA_OPTION,
    OUTPUT_OPTION,
    EXPERIMENT_OPTION,
    ("--kind", {"choices": ("ranked", "tracked", "quick"), "default": "ranked"}),
)
def _run_sweep(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compare 19 models with a report (ranked) or with predictions and run records (tracked), or 4 models (quick)."""
    sweep_fn = {
        "ranked": sweeps.parallel_sweep,
        "tracked": sweeps.tracked_sweep,
        "quick": sweeps.compare_models,
    }[given.kind]
    result = sweep_fn(
        Workspace(spark, given.output),
        read_feature_table(spark, given.data),
        experiment=given.experiment,
    )
    return (
        regression_metrics(result, ["run_name"])
        if given.kind == "tracked"
        else result.orderBy("rank_no")
    )


def _parse_param_grid(spark: SparkSession, given: Namespace) -> dict[str, list[Any]]:
    grid = Configuration.compose_grid(
        overrides=[f"model={given.model}", *(f"model.{axis}" for axis in given.axes)]
    )
    validate(spark, grid)
    return {
        name: list(dict.fromkeys(config.spec.params[name] for config in grid))
        for name, _ in grid[0].spec.overrides
    }


@_command("grid-search", DATA_OPTION, OUTPUT_OPTION, EXPERIMENT_OPTION, *GRID_OPTIONS)
def _grid_search(spark: SparkSession, given: Namespace) -> DataFrame:
    """Cross-validate a parameter grid, then refit, test and save the best combination."""
    param_grid = _parse_param_grid(spark, given)
    workspace = Workspace(spark, given.output)
    features_df = read_feature_table(spark, given.data)
    return selection.grid_search(
        workspace,
        features_df,
        given.model,
        param_grid,
        given.folds,
        experiment=given.experiment,
    )


@_command(
    "tune-chain",
    DATA_OPTION,
    OUTPUT_OPTION,
    EXPERIMENT_OPTION,
    (
        "--encode",
        {
            "action": "append",
            "default": [],
            "help": "a feature whose values are categories; may be repeated",
        },
    ),
    *GRID_OPTIONS,
)
def _tune_pipeline(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a grid search on an ML pipeline that also encodes and scales the features and is saved as one model."""
    param_grid = _parse_param_grid(spark, given)
    workspace = Workspace(spark, given.output)
    features_df = read_feature_table(spark, given.data)
    chains.tune_chain(
        workspace,
        features_df,
        given.model,
        param_grid,
        given.encode,
        given.folds,
        experiment=given.experiment,
    )
    return workspace.table("fold_scores").read()


@_command(
    "cross-validate",
    DATA_OPTION,
    TRACKING_OPTION,
    EXPERIMENT_OPTION,
    ("--folds", {"type": int, "default": 5}),
    OVERRIDES_OPTION,
)
def _cross_validate(spark: SparkSession, given: Namespace) -> None:
    """Cross-validate a model in a tracked run, logging each fold's score as it completes."""
    validate(spark, [config := Configuration.compose(overrides=given.overrides)])
    train_df = split_table(
        read_feature_table(spark, given.data), config.split_rule
    ).train
    with RunLog(spark, given.tracking).track(
        Run(given.experiment, config.spec.run_name, utc_now().isoformat())
    ) as active_run:
        active_run.log_params(
            {"model_type": config.spec.model_type, **config.spec.params}
        )
        for fold, r2_score in enumerate(
            selection.log_fold_scores(active_run, config.spec, train_df, given.folds)
        ):
            logger.info("Fold %d has an R2 of %s.", fold, r2_score)


@_command(
    "train-submitted",
    DATA_OPTION,
    OUTPUT_OPTION,
    ("--configs", {"required": True, "help": "the table of configurations"}),
)
def _train_submitted(spark: SparkSession, given: Namespace) -> DataFrame:
    """Validate, train and record all submitted configurations that have no run yet."""
    configs = read_table(spark, given.configs, SCHEMAS["configs"])
    features_df = read_feature_table(spark, given.data)
    return submitted.train_submitted(
        Workspace(spark, given.output), configs, catalog_frame(spark), features_df
    )


@_command("score", TRACKING_OPTION, EXPERIMENT_OPTION, DATA_OPTION, OUTPUT_OPTION)
def _score(spark: SparkSession, given: Namespace) -> DataFrame:
    """Score a table with the model from an experiment's best run."""
    run_log = RunLog(spark, given.tracking)
    features_df = read_feature_table(spark, given.data)
    return selection.score_with_best(
        run_log, given.experiment, features_df, given.output
    )


@_command(
    "compare",
    TRACKING_OPTION,
    EXPERIMENT_OPTION,
    *RANKING_OPTIONS,
    ("--top", {"type": int, "default": 10}),
)
def _compare_runs(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show an experiment's best runs with all their logged parameters."""
    return param_table(
        RunLog(spark, given.tracking).read(),
        given.experiment,
        given.metric,
        given.ascending,
        given.top,
    )


@_command(
    "search",
    (
        "--runs",
        {
            "required": True,
            "help": "a tracking folder, or a table of runs ending in .parquet or .json",
        },
    ),
    (
        "--experiment",
        {
            "action": "append",
            "default": [],
            "help": "may be repeated; without it all are searched",
        },
    ),
    *RANKING_OPTIONS,
    ("--limit", {"type": int, "help": "the most runs per experiment"}),
    (
        "filter",
        {
            "nargs": "?",
            "default": "",
            "help": "for example \"metrics.rmse < 3.5 AND tags.author = 'ada'\"",
        },
    ),
)
def _search_runs(spark: SparkSession, given: Namespace) -> DataFrame:
    """Search runs with a filter on their metrics, parameters, tags and attributes."""
    parse_filter(given.filter)
    run_log = RunLog(spark, given.runs)
    runs = (
        run_log.read()
        if run_log.runs.exists()
        else read_table(spark, given.runs, SCHEMAS["runs"])
    )
    matches = search_by_text(
        runs,
        [given.filter],
        given.experiment,
        given.metric,
        given.ascending,
        given.limit,
    )
    return matches.drop("search_no").orderBy("experiment", "rank_no")


@_command(
    "watch",
    TRACKING_OPTION,
    ("--metric", {"default": "cv_r2", "help": "a metric that is logged step by step"}),
)
def _show_run_progress(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show the progress of the latest runs, including those still running."""
    runs = (
        RunLog(spark, given.tracking).progress(given.metric).orderBy(desc("start_time"))
    )
    return runs.select(
        "experiment",
        "run_name",
        "status",
        "start_time",
        "n_points",
        "last_step",
        "last_value",
    )


@_command(
    "compare-sweeps",
    OUTPUT_OPTION,
    *((side, {"help": "a table of configurations"}) for side in "ab"),
    *(
        (
            f"--where-{side}",
            {"default": "true", "help": f"an SQL condition on the table {side}"},
        )
        for side in "ab"
    ),
    (
        "--by",
        {
            "action": "append",
            "default": [],
            "help": "a column, such as experiment, whose values are kept apart",
        },
    ),
)
def _compare_sweeps(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compare two sweeps or two loads of one sweep, and save the settings of configurations whose counts differ."""
    inputs = (given.a, given.where_a), (given.b, given.where_b)
    sweep_a, sweep_b = (
        read_table(spark, path, SCHEMAS["configs"]).filter(condition)
        for path, condition in inputs
    )
    comparison = Table(spark, f"{given.output}/configurations")
    comparison.replace(compare_sweeps(sweep_a, sweep_b, given.by))
    Table(spark, f"{given.output}/surplus_settings").replace(
        surplus_settings(comparison.read())
    )
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return (
        comparison.read()
        .groupBy(*given.by)
        .agg(*totals, bool_and("sweeps_equal").alias("sweeps_equal"))
    )


@_command(
    "attach",
    TRACKING_OPTION,
    ("--run", {"type": int, "required": True, "help": "the id of a recorded run"}),
    ("--under", {"help": "a sub-folder of the run's artifacts"}),
    ("path", {"help": "a file or a folder"}),
)
def _attach_artifacts(spark: SparkSession, given: Namespace) -> DataFrame:
    """Attach files to a run and list its artifacts."""
    store = ArtifactStore(RunLog(spark, given.tracking))
    store.attach_files(given.run, given.path, given.under)
    return store.listing(given.run)


@_command(
    "prune",
    TRACKING_OPTION,
    *RANKING_OPTIONS,
    ("--keep", {"type": int, "default": 10}),
    (
        "--apply",
        {
            "action": "store_true",
            "help": "take the runs out; without this they are only listed",
        },
    ),
)
def _prune_runs(spark: SparkSession, given: Namespace) -> DataFrame:
    """List or remove all but the best runs of each experiment."""
    return prune(
        RunLog(spark, given.tracking).runs,
        given.keep,
        given.metric,
        given.ascending,
        dry_run=not given.apply,
    )


@_command(
    "register",
    TRACKING_OPTION,
    REGISTRY_OPTION,
    *RANKING_OPTIONS,
    (
        "--execution",
        {
            "required": True,
            "help": "names this execution; repeating it registers nothing twice",
        },
    ),
    (
        "--versions",
        {"help": "a table of existing versions to start a new registry from"},
    ),
)
def _register_models(spark: SparkSession, given: Namespace) -> DataFrame:
    """Register each experiment's best run as the next version of its model."""
    registry = ModelRegistry(spark, given.registry)
    schema = SCHEMAS["model_versions"]
    registry.adopt(
        read_table(spark, given.versions, schema)
        if given.versions
        else create_local_df(spark, [], schema)
    )
    runs = RunLog(spark, given.tracking).read()
    return registry.register_best(
        runs, given.execution, given.metric, given.ascending
    ).filter("is_new")


@_command(
    "apply-stages",
    REGISTRY_OPTION,
    ("--requests", {"required": True, "help": "the table of stage requests"}),
)
def _apply_stages(spark: SparkSession, given: Namespace) -> DataFrame:
    """Apply stage transition requests to the registry."""
    requests = read_table(spark, given.requests, SCHEMAS["stage_requests"])
    return (
        ModelRegistry(spark, given.registry)
        .apply_requests(requests)
        .filter("old_stage != new_stage")
    )


@_command(
    "move",
    REGISTRY_OPTION,
    MODEL_NAME_OPTION,
    ("--version", {"type": int, "required": True}),
    STAGE_OPTION,
)
def _transition_stage(spark: SparkSession, given: Namespace) -> None:
    """Promote or roll back to a version, archiving the version previously in that stage."""
    ModelRegistry(spark, given.registry).move(given.name, given.version, given.stage)


@_command(
    "score-released",
    REGISTRY_OPTION,
    TRACKING_OPTION,
    MODEL_NAME_OPTION,
    STAGE_OPTION,
    DATA_OPTION,
    OUTPUT_OPTION,
)
def _score_registered_model(spark: SparkSession, given: Namespace) -> DataFrame:
    """Score a table with the registered model version for the given name and stage."""
    stores = ModelRegistry(spark, given.registry), RunLog(spark, given.tracking)
    features_df = read_feature_table(spark, given.data)
    return releases.score_released(
        *stores, given.name, given.stage, features_df, given.output
    )


@_command("load-results", REPORT_FILES_OPTION, OUTPUT_OPTION)
def _load_results(spark: SparkSession, given: Namespace) -> DataFrame:
    """Append new results summaries to the results table."""
    return ingest.load_results(read_report_files(spark, given.files), given.output)


@_command(
    "report",
    REPORT_FILES_OPTION,
    OUTPUT_OPTION,
    ("--title", {"default": "Experiment report"}),
)
def _write_result_reports(spark: SparkSession, given: Namespace) -> DataFrame:
    """Write a Markdown report for every results summary."""
    return write_reports(
        read_report_files(spark, given.files), given.output, given.title
    )


@_command("failures", REPORT_FILES_OPTION, OUTPUT_OPTION)
def _write_failure_reports(spark: SparkSession, given: Namespace) -> DataFrame:
    """Write a report for every error notification."""
    return write_failure_reports(
        read_report_files(spark, given.files), given.output
    ).drop("plain_text", "markdown")


@_command(
    "import-history",
    OUTPUT_OPTION,
    ("--job", {"help": "only this job's runs"}),
    ("--limit", {"type": int, "help": "only so many of each job's newest runs"}),
    ("folder", {"help": "a folder with one JSON file per run"}),
)
def _import_history(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load a folder of job history files into a table of runs and stages, quarantining corrupt files."""
    return import_history(spark, given.folder, given.output, given.job, given.limit)


def _build_stream_folders(given: Namespace) -> StreamFolders:
    return StreamFolders(
        given.input, given.output, given.checkpoint, given.files_per_batch, given.poll
    )


@_command("stream", ("job", {"choices": STREAM_JOBS}), *STREAM_OPTIONS)
def _run_stream(spark: SparkSession, given: Namespace) -> None:
    """Incrementally update a table from a stream of events, metric points or predictions."""
    STREAM_JOBS[given.job](spark, _build_stream_folders(given)).awaitTermination()


@_command(
    "stream-hung-tasks",
    ("--limit-minutes", {"type": float, "default": 60}),
    *STREAM_OPTIONS,
)
def _stream_hung_tasks(spark: SparkSession, given: Namespace) -> None:
    """Raise an alert when a task attempt exceeds the timeout, and resolve or retract it when the attempt ends."""
    timeout = timedelta(minutes=given.limit_minutes)
    jobs.raise_hung_task_alerts(
        spark, _build_stream_folders(given), timeout
    ).awaitTermination()


@_command(
    "stream-digests",
    ("--final", {"action": "store_true", "help": "also close the last days"}),
    *STREAM_OPTIONS,
)
def _stream_digests(spark: SparkSession, given: Namespace) -> None:
    """Publish each workflow's digest when a daily window closes, and corrections for late events."""
    digests = DailyDigests(spark, _build_stream_folders(given))
    digests.start().awaitTermination()
    if given.final:
        digests.close_open_days()


@_command(
    "stream-scores",
    ("--model", {"required": True, "help": "the folder of a saved model"}),
    *STREAM_OPTIONS,
)
def _stream_scores(spark: SparkSession, given: Namespace) -> None:
    """Score a stream of rows with a saved model."""
    jobs.score_arrivals(
        spark, _build_stream_folders(given), given.model
    ).awaitTermination()


@_command(
    "query",
    (
        "name",
        {
            "choices": all_queries(),
            "metavar": "name",
            "help": "one of the names that 'queries' lists",
        },
    ),
    ("--tables", {"required": True, "help": "the folder that holds <table>.parquet"}),
    (
        "--output",
        {
            "help": "a new path ending in .csv, .parquet or .json; without it the first rows are shown"
        },
    ),
)
def _query(spark: SparkSession, given: Namespace) -> DataFrame | None:
    """Run a built-in query."""
    result = all_queries()[given.name](spark, given.tables)
    return write_table(result, given.output) if given.output else result


@_command("queries")
def _list_queries(spark: SparkSession, given: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in all_queries().items():
        print(f"{name:28}{query_fn.__doc__}")


@_command("models")
def _list_models(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the models that can be trained."""
    return catalog_frame(spark).drop("param_rules")


def main(argv: Sequence[str] | None = None) -> int:
    parser = ArgumentParser("fitledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fitledger").setLevel(logging.INFO)
    try:
        result = args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (FileNotFoundError, LookupError, ValueError) as error:
        logger.error("%s", error)
        return 1
    if result is not None:
        result.show(truncate=80)
    return 0
