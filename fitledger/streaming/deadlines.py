"""Streaming detection of overdue task attempts using event-time timers.

The state store holds one timer for each attempt that has started and neither ended nor timed out. All other attempt
data is stored in a table as min/max aggregates, so late and duplicate events can be merged in any order, long after
the attempt has been evicted from the state.
"""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    substring_index,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from fitledger.functions.numbers import epoch_micros, from_epoch_micros, seconds_between
from fitledger.monitoring.events import ATTEMPT
from fitledger.session import materialize
from fitledger.sources.stored import KeyedTable, Table

ATTEMPT_TIMEOUT = timedelta(hours=1)
# When terminal events share a timestamp, the outcome listed last takes precedence.
TERMINAL_OUTCOMES = ["success", "retry", "failed"]
OUTCOME_COLUMNS = [*ATTEMPT, "started_at", "ended_at", "duration_seconds", "outcome"]
ATTEMPT_UPDATE_COLUMNS = """
    dag_id string, dag_run_id string, task_id string, try_number int,
    started bigint, ended bigint, ending int, is_overdue boolean"""
# The largest epoch value in milliseconds that a timestamp can hold.
MAX_TIMESTAMP_MS = 2**63 // 1000
# Maximum number of workflow run IDs in a pushed-down filter. A batch with more scans all stored attempts.
MOST_RUNS_BY_NAME = 1000


def track_attempt_updates(task_events: DataFrame, limit: timedelta) -> DataFrame:
    """From a stream of task events, emit one update per attempt in each batch, plus a row when an attempt times out.

    The watermark is the latest event time seen. Requires the RocksDB state store.
    """
    outcome_rank = array_position(
        lit(TERMINAL_OUTCOMES), substring_index("event_type", "_", -1)
    ).cast("int")
    events_df = task_events.select(
        *ATTEMPT, epoch_micros("event_time").alias("at"), outcome_rank.alias("ending")
    )
    # Timers use milliseconds and events use microseconds, so treat each microsecond as a millisecond to keep precision.
    scaled_df = events_df.withColumn(
        "clock", timestamp_millis(least(greatest("at", lit(0)), lit(MAX_TIMESTAMP_MS)))
    )
    # Drop the watermark column so that late events are kept. The watermark still fires the timers.
    by_attempt = (
        scaled_df.withWatermark("clock", "0 seconds").drop("clock").groupBy(*ATTEMPT)
    )
    updates_df = by_attempt.transformWithState(
        _build_timeout_processor(limit // timedelta(microseconds=1)),
        ATTEMPT_UPDATE_COLUMNS,
        "append",
        "eventTime",
    )
    timestamp_cols = (
        from_epoch_micros(name).alias(f"{name}_at") for name in ("started", "ended")
    )
    return updates_df.select(*ATTEMPT, *timestamp_cols, "ending", "is_overdue")


class AttemptTable(KeyedTable):
    """Stores each attempt's earliest start, latest end, ``outcome`` and ``alert_state``, as computed by the stream."""

    def __init__(self, spark: SparkSession, root: str, limit: timedelta):
        super().__init__(spark, root, ATTEMPT)
        self.limit = limit

    def merged(self, updates_df: DataFrame) -> DataFrame:
        """Merge a batch from ``track_attempt_updates`` with the stored rows and return the updated attempts."""
        combined_df = updates_df.withColumn("alert_state", lit(None).cast("string"))
        if self.exists():
            # Older versions of an attempt aggregate like updates, so they need not be deduplicated first.
            stored_df = self.rows_around(updates_df).join(updates_df, ATTEMPT, "semi")
            combined_df = combined_df.union(stored_df.select(*combined_df.columns))
        last_end = F.max(struct("ended_at", "ending"))
        aggregated_df = combined_df.groupBy(*ATTEMPT).agg(
            F.min("started_at").alias("started_at"),
            last_end.ended_at.alias("ended_at"),
            last_end.ending.alias("ending"),
            bool_or("is_overdue").alias("is_overdue"),
            bool_or(isnotnull("alert_state")).alias("was_raised"),
        )
        deadline = col("started_at") + self.limit
        is_hung = isnull("ended_at") & col("is_overdue")
        unfinished_outcome = when(is_hung, "timeout").otherwise("running")
        alert_state = when(is_hung, "open").when(col("ended_at") > deadline, "resolved")
        derived_cols = {
            "deadline": deadline,
            "duration_seconds": seconds_between(col("started_at"), col("ended_at")),
            "outcome": coalesce(
                get(lit(TERMINAL_OUTCOMES), col("ending") - 1), unfinished_outcome
            ),
            "alert_state": alert_state.when(col("was_raised"), "withdrawn"),
        }
        return materialize(aggregated_df.withColumns(derived_cols).drop("was_raised"))

    def rows_around(self, updates_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows for the batch's workflow runs. Predicate pushdown skips past runs."""
        stored_df = Table(self.spark, self.root).read()
        run_ids = [
            run_id
            for (run_id,) in updates_df.select("dag_run_id")
            .distinct()
            .head(MOST_RUNS_BY_NAME + 1)
        ]
        return (
            stored_df
            if len(run_ids) > MOST_RUNS_BY_NAME
            else stored_df.filter(col("dag_run_id").isin(run_ids))
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        return rows.sort("dag_run_id", *ATTEMPT)


def get_attempt_alerts(attempts: DataFrame) -> DataFrame:
    """Return the alerts in ``AttemptTable`` rows: 'open', 'resolved' (ended late) or 'withdrawn' (ended on time)."""
    return attempts.filter(isnotnull("alert_state")).select(
        *(*ATTEMPT, "started_at", "deadline", "ended_at", "alert_state", "outcome"),
        seconds_between(col("deadline"), col("ended_at")).alias("overdue_seconds"),
    )


def _build_timeout_processor(limit: int) -> StatefulProcessor:
    """Define the processor locally so it is pickled by value: Spark first loads it in a process without this package."""
    AttemptUpdate = Row(*ATTEMPT, "started", "ended", "ending", "is_overdue")

    class TimeoutProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.pending = handle.getValueState("pending", "overdue_from bigint")

        def handleInputRows(
            self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
        ) -> Iterator[Row]:
            first_start, last_end = None, ()
            for row in rows:
                if row.ending:
                    last_end = max(last_end, (row.at, row.ending))
                elif first_start is None or row.at < first_start:
                    first_start = row.at
            pending_timer = self.pending.get()
            if pending_timer and (
                last_end or first_start + limit + 1 < pending_timer[0]
            ):
                self.handle.deleteTimer(pending_timer[0])
                self.pending.clear()
                pending_timer = None
            if not pending_timer and not last_end:
                self.handle.registerTimer(first_start + limit + 1)
                self.pending.update((first_start + limit + 1,))
            return iter(
                [AttemptUpdate(*key, first_start, *(last_end or (None, None)), False)]
            )

        def handleExpiredTimer(
            self,
            key: tuple,
            timerValues: TimerValues,
            expiredTimerInfo: ExpiredTimerInfo,
        ) -> Iterator[Row]:
            self.pending.clear()
            return iter([AttemptUpdate(*key, None, None, None, True)])

    return TimeoutProcessor()
