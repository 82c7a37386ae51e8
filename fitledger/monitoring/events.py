"""Parse and aggregate scheduler events for DAGs and tasks. Inputs may be batch or streaming unless noted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
    try_divide,
    when,
    window,
)

from fitledger.functions.documents import with_parsed_json
from fitledger.functions.numbers import parse_iso_timestamp
from fitledger.functions.text import once
from fitledger.operators.ranking import highest

# Maps each task event type to the name of its count column.
TASK_EVENTS = {
    "task_started": "n_started",
    "task_success": "n_success",
    "task_failed": "n_failed",
    "task_retry": "n_retry",
}
DAG_EVENTS = ("dag_started", "dag_success", "dag_failed")
ALERT_LEVELS = {"task_retry": "WARNING", "task_failed": "ERROR", "dag_failed": "ERROR"}
EVENT_SCHEMA = """
    event_type string, timestamp string, error struct<type string, message string>,
    task_context struct<dag_id string, run_id string, task_id string, try_number int, duration double>,
    dag_context struct<dag_id string, run_id string>"""

DAG_RUN = ["dag_id", "dag_run_id"]
ATTEMPT = [*DAG_RUN, "task_id", "try_number"]
# Deduplication key: deliveries that match on these columns are the same event.
EVENT = [*ATTEMPT, "event_type", "event_time"]


def parse_events(deliveries: DataFrame) -> DataFrame:
    """Parse and flatten JSON payloads. Only invalid rows get a rejection ``reason`` and keep their raw ``body``.

    DAG events have an empty ``task_id`` and ``try_number`` 0, so that all events use the same key columns.
    """
    doc = col("doc")
    is_task = doc.event_type.isin(*TASK_EVENTS)
    is_dag = doc.event_type.isin(*DAG_EVENTS)

    def get_context_field(field_name: str, dag_value: Column) -> Column:
        return when(is_task, doc.task_context[field_name]).otherwise(dag_value)

    reason = (
        when(doc.isNull(), "malformed JSON")
        .when(~coalesce(is_task | is_dag, lit(False)), "unknown event type")
        .when(isnull("event_time"), "unreadable timestamp")
        .when(greatest(*map(isnull, ATTEMPT)), "incomplete context")
    )
    return (
        with_parsed_json(deliveries, EVENT_SCHEMA)
        .withColumn("event_time", once(parse_iso_timestamp(doc.timestamp)))
        .withColumns(
            {
                "dag_id": get_context_field("dag_id", doc.dag_context.dag_id),
                "dag_run_id": get_context_field("run_id", doc.dag_context.run_id),
                "task_id": get_context_field("task_id", lit("")),
                "try_number": get_context_field("try_number", lit(0)),
                "event_type": doc.event_type,
                "duration_seconds": doc.task_context.duration,
                "error_type": doc.error.type,
                "error_message": doc.error.message,
            }
        )
        .select(
            *("delivery_id", *EVENT, "duration_seconds", "error_type", "error_message"),
            reason.alias("reason"),
            when(reason.isNotNull(), col("body")).alias("body"),
        )
    )


def alert_level() -> Column:
    """Return a parsed event's alert severity, or null if it is not a failure or a retry."""
    return coalesce(
        *(
            when(_is_event_type(event_type), level)
            for event_type, level in ALERT_LEVELS.items()
        )
    )


def valid_events(deliveries: DataFrame) -> DataFrame:
    return parse_events(deliveries).filter(isnull("reason")).drop("reason", "body")


def task_events(deliveries: DataFrame) -> DataFrame:
    return valid_events(deliveries).filter(col("event_type").isin(*TASK_EVENTS))


def _is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def _counts_by_type() -> list[Column]:
    return [
        count_if(_is_event_type(event_type)).alias(name)
        for event_type, name in TASK_EVENTS.items()
    ]


def task_reliability(deliveries: DataFrame) -> DataFrame:
    """Return each task's event counts by type, mean success duration and most frequent error. Batch only."""
    first_delivery = min_by(
        struct("duration_seconds", "error_type"), "delivery_id"
    ).alias("first_copy")
    events = (
        task_events(deliveries)
        .groupBy(*EVENT)
        .agg(first_delivery)
        .select(*EVENT, "first_copy.*")
    )
    error = when(_is_event_type("task_failed", "task_retry"), col("error_type"))
    success_seconds = when(_is_event_type("task_success"), col("duration_seconds"))
    stats_by_error = (
        events.withColumn("error", error)
        .groupBy("dag_id", "task_id", "error")
        .agg(
            *_counts_by_type(),
            nullif(count("error"), lit(0)).alias("n_errors"),
            F.sum(success_seconds).alias("seconds"),
            count(success_seconds).alias("n_timed"),
        )
    )
    return stats_by_error.groupBy("dag_id", "task_id").agg(
        *(F.sum(name).alias(name) for name in TASK_EVENTS.values()),
        try_divide(F.sum("seconds"), F.sum("n_timed")).alias("avg_success_seconds"),
        highest(col("error"), col("n_errors"), "error").alias("top_error"),
    )


def window_counts(
    events: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "30 minutes",
) -> DataFrame:
    """Count task events by type per DAG and sliding event-time window. Expects deduplicated input."""
    counts = events.groupBy(
        "dag_id", window("event_time", window_duration, slide_duration)
    ).agg(*_counts_by_type())
    return counts.select(
        "dag_id", col("window.start").alias("window_start"), *TASK_EVENTS.values()
    )


def dag_run_status(deliveries: DataFrame) -> DataFrame:
    """Return the state, start and end times, distinct task count and retry count of each DAG run.

    Streaming does not support distinct counts, and a set of task ids per run would grow without bound. Instead, each
    task event also emits a 'task_seen' marker with no try number or timestamp, which is deduplicated and then counted.
    """
    task_marker = struct(
        lit("task_seen").alias("event_type"),
        lit(0).alias("try_number"),
        lit(None).cast("timestamp_ntz").alias("event_time"),
    )
    event = struct("event_type", "try_number", "event_time")
    records = array_compact(
        array(
            when(_is_event_type(*TASK_EVENTS), task_marker),
            when(_is_event_type("task_retry", *DAG_EVENTS), event),
        )
    )
    last_end_event = F.max(
        when(
            _is_event_type("dag_success", "dag_failed"),
            struct("event_time", _is_event_type("dag_failed").alias("failed")),
        )
    )
    return (
        valid_events(deliveries)
        .select(*DAG_RUN, "task_id", inline(records))
        .dropDuplicates()
        .groupBy(*DAG_RUN)
        .agg(
            when(last_end_event.failed, "failed")
            .when(~last_end_event.failed, "success")
            .otherwise("running")
            .alias("state"),
            F.min(when(_is_event_type("dag_started"), col("event_time"))).alias(
                "started_at"
            ),
            last_end_event.event_time.alias("ended_at"),
            count_if(_is_event_type("task_seen")).alias("n_tasks"),
            count_if(_is_event_type("task_retry")).alias("n_retries"),
        )
    )
