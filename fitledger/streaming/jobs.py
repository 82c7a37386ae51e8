"""Streaming jobs. Each starts a query over a ``StreamFolders`` and returns it.

No job drops late data: deliveries can be days late and duplicates days apart. The event and attempt jobs keep only open
days and pending deadlines in state, and reconcile the rest against a stored table. The three jobs that track runs
never evict their state. State keys are fine-grained, so no single run or workflow causes skew.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from fitledger.functions.numbers import finite_or_null, is_finite
from fitledger.models.store import load_model
from fitledger.monitoring import events
from fitledger.operators.metrics import is_scorable
from fitledger.session import ROCKSDB_STATE_STORE_SETTINGS, with_settings
from fitledger.sources.schemas import SCHEMAS
from fitledger.sources.stored import KeyedTable
from fitledger.streaming.deadlines import (
    ATTEMPT_TIMEOUT,
    AttemptTable,
    get_attempt_alerts,
    track_attempt_updates,
)
from fitledger.streaming.documents import DocumentStreamSource
from fitledger.streaming.folders import StreamFolders
from fitledger.streaming.ledger import (
    EventLedger,
    collect_event_days,
    union_with_deduplicated,
)
from fitledger.tracking.points import latest_points
from fitledger.tracking.predictions import metrics_by_run

RUN_KEY = ["run_id"]
METRIC_KEY = ["run_id", "metric"]
WINDOW_KEY = ["dag_id", "window_start"]


def ingest_events(spark: SparkSession, folders: StreamFolders) -> StreamingQuery:
    """Append deduplicated scheduler events, and quarantine invalid bodies with their ``delivery_id`` and a reason."""

    def write_batch(seen: DataFrame, batch_no: int) -> None:
        folders.append(
            seen,
            batch_no,
            partial(_get_new_and_invalid_events, folders.ledger(spark), batch_no),
        )

    return folders.for_each_batch(
        union_with_deduplicated(
            events.parse_events(folders.read(spark, SCHEMAS["task_events"]))
        ),
        write_batch,
    )


def raise_failure_alerts(spark: SparkSession, folders: StreamFolders) -> StreamingQuery:
    """Stream the scheduler's JSON files, one per event, and append an alert for every failure and retry."""
    source = DocumentStreamSource(spark, folders)
    parsed_df = events.parse_events(
        source.stream().withColumnRenamed("file_path", "delivery_id")
    ).select(
        *(
            *events.EVENT,
            events.alert_level().alias("alert_level"),
            "error_type",
            "error_message",
        ),
        *(col("delivery_id").alias("file_path"), "reason"),
    )

    def write_batch(seen: DataFrame, batch_no: int) -> None:
        folders.append(
            seen,
            batch_no,
            partial(_get_new_and_invalid_events, folders.ledger(spark), batch_no),
        )
        if folders.poll_interval:
            source.list_arrivals()

    return folders.for_each_batch(
        union_with_deduplicated(
            parsed_df.filter(isnotnull("reason") | isnotnull("alert_level"))
        ),
        write_batch,
    )


def _get_new_and_invalid_events(
    ledger: EventLedger, batch_no: int, seen: DataFrame
) -> DataFrame:
    return (
        ledger.admit(seen, batch_no)
        .unionByName(seen.filter(isnotnull("reason")))
        .drop("vouched")
    )


def count_events(spark: SparkSession, folders: StreamFolders) -> StreamingQuery:
    """Maintain task event counts per workflow in one-hour windows that slide every 30 minutes."""
    ledger = folders.ledger(spark)
    table = KeyedTable(spark, folders.output, WINDOW_KEY)
    window_duration = timedelta(hours=1)
    parsed_df = events.parse_events(folders.read(spark, SCHEMAS["task_events"])).select(
        *events.EVENT, "reason"
    )

    def upsert_window_counts(seen: DataFrame, batch_no: int) -> None:
        if not table.exists() or not seen.isEmpty():
            affected_windows_df = events.window_counts(
                ledger.admit(seen, batch_no)
            ).select(*WINDOW_KEY)
            bounds_df = affected_windows_df.select(
                explode(
                    array("window_start", col("window_start") + window_duration)
                ).alias("event_time")
            )
            table.upsert(
                events.window_counts(
                    ledger.events_on(collect_event_days(bounds_df))
                ).join(affected_windows_df, WINDOW_KEY, "semi")
            )

    return folders.for_each_batch(
        union_with_deduplicated(
            parsed_df.filter(col("event_type").isin(*events.TASK_EVENTS))
        ),
        upsert_window_counts,
    )


def pair_attempts(
    spark: SparkSession, folders: StreamFolders, limit: timedelta = ATTEMPT_TIMEOUT
) -> StreamingQuery:
    """Maintain each task attempt's duration and outcome. An attempt exceeding ``limit`` is a timeout until it ends."""
    attempt_table = AttemptTable(spark, folders.output, limit)
    updates_df = _read_attempt_updates(spark, folders, limit)
    return folders.for_each_batch(
        updates_df,
        lambda batch_df, _: attempt_table.upsert(attempt_table.merged(batch_df)),
    )


def raise_hung_task_alerts(
    spark: SparkSession, folders: StreamFolders, limit: timedelta = ATTEMPT_TIMEOUT
) -> StreamingQuery:
    """Store an alert as soon as an attempt exceeds ``limit``, and resolve or withdraw it on a terminal event.

    A restarted stream must use the same limit.
    """
    attempt_table = AttemptTable(spark, f"{folders.checkpoint}/attempts", limit)
    alert_table = KeyedTable(spark, folders.output, events.ATTEMPT)

    def write_batch(updates_df: DataFrame, _: int) -> None:
        if not alert_table.exists() or not updates_df.isEmpty():
            merged_df = attempt_table.merged(updates_df)
            alert_table.upsert(get_attempt_alerts(merged_df))
            attempt_table.upsert(merged_df)

    return folders.for_each_batch(
        _read_attempt_updates(spark, folders, limit), write_batch
    )


def _read_attempt_updates(
    spark: SparkSession, folders: StreamFolders, limit: timedelta
) -> DataFrame:
    deliveries_df = folders.read(
        with_settings(spark, ROCKSDB_STATE_STORE_SETTINGS), SCHEMAS["task_events"]
    )
    return track_attempt_updates(events.task_events(deliveries_df), limit)


def follow_dag_runs(spark: SparkSession, folders: StreamFolders) -> StreamingQuery:
    """Maintain a status row for every workflow run."""
    return folders.upsert(
        events.dag_run_status(folders.read(spark, SCHEMAS["task_events"])),
        events.DAG_RUN,
    )


def follow_metric_points(spark: SparkSession, folders: StreamFolders) -> StreamingQuery:
    """Maintain the latest value and the range of every run's logged metrics."""
    return folders.upsert(
        latest_points(folders.read(spark, SCHEMAS["metric_points"])), METRIC_KEY
    )


def follow_predictions(spark: SparkSession, folders: StreamFolders) -> StreamingQuery:
    """Update every run's R2, RMSE, MAE and MAPE as its predictions arrive."""
    scorable_df = folders.read(spark, SCHEMAS["predictions"]).filter(is_scorable())
    return folders.upsert(metrics_by_run(scorable_df).drop("n_skipped"), RUN_KEY)


def score_arrivals(
    spark: SparkSession, folders: StreamFolders, model_path: str
) -> StreamingQuery:
    """Append a saved model's prediction for every arriving row, and quarantine rows with an invalid feature.

    Each batch is scored as a static DataFrame, so that models which score using a join are also supported.
    """
    model = load_model(spark, model_path)
    key_col, feature_cols, target_col = model.columns

    def score_batch(batch_df: DataFrame) -> DataFrame:
        reason = coalesce(
            *(
                when(~is_finite(name), f"{name} is missing or not finite")
                for name in feature_cols
            )
        )
        error = finite_or_null(col(target_col)) - col("predicted")
        return model.transform(batch_df).select(
            key_col, "predicted", error.alias("error"), reason.alias("reason")
        )

    return folders.for_each_batch(
        folders.read(spark, SCHEMAS["tracts"]),
        partial(folders.append, work=score_batch),
    )
