"""Backfill queries that run each streaming job over a full table in several batches and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fitledger.models.catalog import ModelSpec
from fitledger.models.data import split_table
from fitledger.models.fitting import fit
from fitledger.models.store import ModelStore
from fitledger.monitoring import events
from fitledger.session import new_scratch_path
from fitledger.sources.schemas import load
from fitledger.streaming import jobs
from fitledger.streaming.deadlines import OUTCOME_COLUMNS
from fitledger.streaming.digests import DailyDigests
from fitledger.streaming.folders import StreamFolders, prepare_backfill_folders


def _prepare_backfill(df: DataFrame) -> StreamFolders:
    arrival_col = "received_at" if "received_at" in df.columns else None
    return prepare_backfill_folders(
        df, new_scratch_path(df.sparkSession, "stream"), arrival=arrival_col
    )


def _run_backfill(
    job: Callable[[SparkSession, StreamFolders], StreamingQuery], df: DataFrame
) -> StreamFolders:
    folders = _prepare_backfill(df)
    job(df.sparkSession, folders).awaitTermination()
    return folders


def stream_task_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid scheduler events as a flat, deduplicated table."""
    folders = _run_backfill(jobs.ingest_events, load(spark, data_dir, "task_events"))
    return folders.appended(spark).select(
        *events.EVENT, "duration_seconds", "error_type"
    )


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count task starts, successes, failures and retries per workflow in sliding one-hour windows."""
    return _run_backfill(
        jobs.count_events, load(spark, data_dir, "task_events")
    ).upserted(spark, jobs.WINDOW_KEY)


def stream_task_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and outcome of every task attempt, including those that never ended."""
    folders = _run_backfill(jobs.pair_attempts, load(spark, data_dir, "task_events"))
    return folders.upserted(spark, events.ATTEMPT).select(*OUTCOME_COLUMNS)


def stream_hung_task_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for attempts that did not end within an hour, excluding withdrawn alerts."""
    folders = _run_backfill(
        jobs.raise_hung_task_alerts, load(spark, data_dir, "task_events")
    )
    return folders.upserted(spark, events.ATTEMPT).filter("alert_state != 'withdrawn'")


def stream_daily_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily run, failure and retry counts per workflow: the published digests with corrections applied."""
    digests = DailyDigests(
        spark, _prepare_backfill(load(spark, data_dir, "task_events"))
    )
    digests.start().awaitTermination()
    digests.close_open_days()
    return digests.corrected()


def stream_dag_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every workflow run."""
    return _run_backfill(
        jobs.follow_dag_runs, load(spark, data_dir, "task_events")
    ).upserted(spark, events.DAG_RUN)


def stream_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run's latest metric values, handling late, duplicate and out-of-order points."""
    return _run_backfill(
        jobs.follow_metric_points, load(spark, data_dir, "metric_points")
    ).upserted(spark, jobs.METRIC_KEY)


def stream_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run's error metrics, computed incrementally as predictions arrive."""
    return _run_backfill(
        jobs.follow_predictions, load(spark, data_dir, "predictions")
    ).upserted(spark, jobs.RUN_KEY)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge model, then return its predictions for all arriving rows."""
    tracts_df = load(spark, data_dir, "tracts")
    ridge_model = fit(ModelSpec.of("ridge"), split_table(tracts_df).train)
    model_path = ModelStore(spark, new_scratch_path(spark, "models")).save(
        "ridge", ridge_model
    )
    return (
        _run_backfill(partial(jobs.score_arrivals, model_path=model_path), tracts_df)
        .appended(spark)
        .drop("reason")
    )
