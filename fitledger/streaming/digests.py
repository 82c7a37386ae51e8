"""Daily digests per workflow, published once when the day closes and corrected for late events.

The output is append-only. New totals are compared with the published rows and only the delta is appended, so
replaying a batch after a restart is idempotent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    window,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from fitledger.monitoring import events
from fitledger.session import create_local_df, materialize
from fitledger.sources.schemas import SCHEMAS
from fitledger.sources.stored import Table
from fitledger.streaming.folders import StreamFolders
from fitledger.streaming.ledger import (
    collect_event_days,
    event_day,
    deduplicate_event_stream,
    union_with_deduplicated,
)

# Maps each separately counted event type to its digest column.
COUNTED_EVENTS = {
    "dag_started": "n_runs_started",
    "dag_success": "n_runs_succeeded",
    "dag_failed": "n_runs_failed",
    "task_failed": "n_task_failures",
    "task_retry": "n_retries",
}
COUNTS = ("n_events", *COUNTED_EVENTS.values())
DIGEST_KEY = ["dag_id", "event_day"]
PUBLISHED_COLUMNS = "dag_id string, event_day date, kind string" + "".join(
    f", {name} bigint" for name in COUNTS
)


class DailyDigests:
    """Builds daily digests from the events that arrive in a ``StreamFolders`` input."""

    def __init__(self, spark: SparkSession, folders: StreamFolders):
        self.spark = spark
        self.folders = folders
        self._table = Table(spark, folders.output)
        self._ledger = folders.ledger(spark)

    def start(self) -> StreamingQuery:
        """Start the daily aggregation. A day and its events are evicted from state when the watermark closes it."""
        parsed_df = events.parse_events(
            self.folders.read(self.spark, SCHEMAS["task_events"])
        )
        valid_df = parsed_df.filter(isnull("reason")).select(*events.EVENT, "reason")
        by_day = deduplicate_event_stream(valid_df).groupBy(
            "dag_id", event_day(), window("day_end", "1 day")
        )
        daily_counts_df = by_day.agg(*_counts()).drop("window")
        return self.folders.for_each_batch(
            union_with_deduplicated(valid_df).unionByName(
                daily_counts_df, allowMissingColumns=True
            ),
            self._write,
        )

    def close_open_days(self) -> None:
        """Publish the final days, which the watermark will not close. Use on a stopped stream whose input has ended.

        If the stream resumes, further events for these days are published as corrections.
        """
        (last_digest_day,) = (
            self.published()
            .filter(col("kind") == "digest")
            .agg(F.max("event_day"))
            .first()
        )
        days = [
            day
            for day in self._ledger.days()
            if ((last_digest_day or date.min) - day).days <= 1
        ]
        self._publish(self._recount(days).withColumn("is_closing", lit(True)))

    def published(self) -> DataFrame:
        """Return all published rows. ``kind`` is 'digest' (at most one per workflow and day) or 'correction'."""
        return (
            self._table.read()
            if self._table.exists()
            else create_local_df(self.spark, [], PUBLISHED_COLUMNS)
        )

    def corrected(self) -> DataFrame:
        """Return each digest with its corrections applied."""
        return (
            self.published()
            .groupBy(*DIGEST_KEY)
            .agg(*(F.sum(name).alias(name) for name in COUNTS))
        )

    def _write(self, batch_df: DataFrame, batch_no: int) -> None:
        totals_df = batch_df.filter(isnotnull("n_events")).select(
            *DIGEST_KEY, *COUNTS, lit(True).alias("is_closing")
        )
        events_df = batch_df.filter(isnull("n_events")).select(
            *events.EVENT, "reason", "vouched"
        )
        if not events_df.isEmpty():
            late_df = self._ledger.admit(events_df, batch_no).filter("NOT vouched")
            recounted_df = self._recount(collect_event_days(late_df)).join(
                late_df.select("dag_id", event_day()), DIGEST_KEY, "semi"
            )
            totals_df = totals_df.unionByName(recounted_df, allowMissingColumns=True)
        self._publish(totals_df)

    def _recount(self, days: list[date]) -> DataFrame:
        return (
            self._ledger.events_on(days).groupBy("dag_id", event_day()).agg(*_counts())
        )

    def _publish(self, totals_df: DataFrame) -> None:
        """Append the delta between the given totals and the published counts for each workflow and day."""
        published_df = self.corrected().select(
            *DIGEST_KEY, struct(*COUNTS).alias("before")
        )
        kind = (
            when(col("is_closing") & isnull("before"), "digest")
            .otherwise("correction")
            .alias("kind")
        )
        delta_cols = (
            (col(name) - zeroifnull(f"before.{name}")).alias(name) for name in COUNTS
        )
        deltas_df = (
            totals_df.join(published_df, DIGEST_KEY, "left")
            .select(*DIGEST_KEY, kind, *delta_cols)
            .filter("n_events > 0")
        )
        if not (deltas_df := materialize(deltas_df)).isEmpty():
            self._table.append(deltas_df)


def _counts() -> list[Column]:
    counts_by_type = (
        count_if(col("event_type") == event_type).alias(name)
        for event_type, name in COUNTED_EVENTS.items()
    )
    return [count("*").alias("n_events"), *counts_by_type]
