"""Deduplication of scheduler events with bounded state, however late the events or their duplicates arrive.

The state store holds only events from open days, and the first occurrence of each is flagged as ``vouched``. Spark
drops late events for closed days, so every input row also bypasses the stateful operator. Unflagged events are checked
against the *ledger*, a table of the events accepted so far, reading only the partitions for their days.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    timestamp_micros,
    window,
    window_time,
)

from fitledger.functions.numbers import epoch_micros
from fitledger.monitoring.events import EVENT
from fitledger.operators.ranking import top_k
from fitledger.session import create_local_df, materialize
from fitledger.sources import files

# A day closes once the stream reads an event timestamped over an hour after the end of that day.
WATERMARK_DELAY = "1 hour 1 millisecond"
LEDGER_COLUMNS = """
    dag_id string, dag_run_id string, task_id string, try_number int, event_type string, event_time timestamp_ntz,
    batch_no bigint"""


def event_day() -> Column:
    return col("event_time").cast("date").alias("event_day")


def deduplicate_event_stream(events_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of valid events, dropping those for closed days. ``day_end`` is the watermark column."""
    timestamped_df = events_df.withColumn(
        "day_end", timestamp_micros(epoch_micros("event_time"))
    )
    windowed_df = timestamped_df.withWatermark("day_end", WATERMARK_DELAY).withColumn(
        "day", window("day_end", "1 day")
    )
    # Use the end of the day as the event time, so an event is late only once its whole day is behind the watermark.
    return (
        windowed_df.withColumn("day_end", window_time("day"))
        .drop("day")
        .dropDuplicatesWithinWatermark(EVENT)
    )


def union_with_deduplicated(parsed_df: DataFrame) -> DataFrame:
    """Union a stream of parsed events with its deduplicated valid events, flagging the latter as ``vouched``."""
    deduplicated_df = deduplicate_event_stream(parsed_df.filter(isnull("reason"))).drop(
        "day_end"
    )
    return deduplicated_df.withColumn("vouched", lit(True)).unionByName(
        parsed_df.withColumn("vouched", lit(False))
    )


def collect_event_days(events_df: DataFrame) -> list[date]:
    return [row.event_day for row in events_df.select(event_day()).distinct().collect()]


class EventLedger:
    """Stores a stream's accepted events, partitioned by day. A replayed batch may record its events twice."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def admit(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Record and return the distinct valid events of a ``union_with_deduplicated`` batch not in any earlier batch.

        Returned events that are not flagged as ``vouched`` arrived after their day had closed.
        """
        deduplicated_df = top_k(
            batch_df.filter(isnull("reason")), EVENT, [desc("vouched")], 1
        ).drop("rank_no")
        deduplicated_df = materialize(deduplicated_df)
        unverified_df = deduplicated_df.filter("NOT vouched")
        existing_df = self._entries(collect_event_days(unverified_df)).filter(
            col("batch_no") < batch_no
        )
        new_events_df = materialize(
            deduplicated_df.filter("vouched").unionByName(
                unverified_df.join(existing_df, EVENT, "anti")
            )
        )
        entries_df = new_events_df.select(
            *EVENT, lit(batch_no).cast("bigint").alias("batch_no"), event_day()
        )
        entries_df.repartitionByRange("event_time", *EVENT).write.parquet(
            self.folder, "append", "event_day"
        )
        return new_events_df

    def days(self) -> list[date]:
        names = files.list_names(self.spark, self.folder)
        return [
            date.fromisoformat(name.partition("=")[2])
            for name in names
            if name.startswith("event_day=")
        ]

    def events_on(self, days: Iterable[date]) -> DataFrame:
        return self._entries(days).select(*EVENT).distinct()

    def _entries(self, days: Iterable[date]) -> DataFrame:
        partition_paths = [
            f"{self.folder}/event_day={day}"
            for day in set(days).intersection(self.days())
        ]
        reader = self.spark.read.schema(LEDGER_COLUMNS)
        return (
            reader.parquet(*partition_paths)
            if partition_paths
            else create_local_df(self.spark, [], LEDGER_COLUMNS)
        )
