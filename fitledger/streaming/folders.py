"""Streams that read a folder of arriving files and keep a table up to date."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from fitledger.functions.numbers import epoch_micros
from fitledger.session import materialize
from fitledger.sources.stored import KeyedTable, Table
from fitledger.streaming.ledger import EventLedger


@dataclass(frozen=True)
class StreamFolders:
    """A stream's input, output and checkpoint locations. Restarting with the same folders resumes the stream.

    Without ``poll_interval`` (such as "1 minute") the stream processes the available files and then stops.
    """

    input: str
    output: str
    checkpoint: str
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark skips files that were last modified over a week before the newest one it has seen.
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        return spark.readStream.options(**options)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read arriving Parquet files as a stream."""
        return self.reader(spark).schema(schema).parquet(self.input)

    def ledger(self, spark: SparkSession) -> EventLedger:
        return EventLedger(spark, f"{self.checkpoint}/ledger")

    def for_each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``write_batch`` with each materialized batch and its number. A restart may replay the last batch."""
        return self._start(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, batch_no: write_batch(materialize(batch_df), batch_no)
            )
        )

    def upsert(
        self, aggregated_df: DataFrame, key_cols: Sequence[str]
    ) -> StreamingQuery:
        """Upsert the groups changed by each batch. A replayed batch writes the same rows again."""
        table = KeyedTable(aggregated_df.sparkSession, self.output, key_cols)
        return self._start(
            aggregated_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: table.upsert(batch_df)
            )
        )

    def upserted(self, spark: SparkSession, key_cols: Sequence[str]) -> DataFrame:
        return KeyedTable(spark, self.output, key_cols).read()

    def append(
        self, batch_df: DataFrame, batch_no: int, work: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append the result of a batch exactly once. Rows with a ``reason`` go to ``outcome=quarantined``.

        Accepted and quarantined rows are partitions of a single write, so they are always consistent.
        """
        outcome = when(isnull("reason"), "accepted").otherwise("quarantined")
        table = Table(batch_df.sparkSession, self.output, partition_by=["outcome"])
        if not table.exists() or not batch_df.isEmpty():
            table.append_once(
                f"batch{batch_no}",
                lambda: work(batch_df).withColumn("outcome", outcome),
            )

    def appended(self, spark: SparkSession, outcome: str = "accepted") -> DataFrame:
        return (
            Table(spark, self.output)
            .read()
            .filter(col("outcome") == outcome)
            .drop("outcome")
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def prepare_backfill_folders(
    df: DataFrame, folder: str, n_batches: int = 3, arrival: str | None = None
) -> StreamFolders:
    """Write ``df`` under ``folder`` as input files that a stream processes in about ``n_batches`` batches.

    If ``arrival`` names a timestamp column, earlier rows go into earlier batches.
    """
    input_path = f"{folder}/input"
    if arrival is None:
        batched_df = df.withColumn("_batch", monotonically_increasing_id() % n_batches)
        batched_df.write.partitionBy("_batch").parquet(input_path)
    else:
        arrival_micros = zeroifnull(epoch_micros(arrival))
        probabilities = [n / n_batches for n in range(1, n_batches)]
        boundaries = df.select(arrival_micros.alias("time")).approxQuantile(
            "time", probabilities, 0.01
        )
        for batch_no in range(len(boundaries) + 1):
            is_in_batch = (
                sum(
                    (
                        (arrival_micros > boundary).cast("int")
                        for boundary in boundaries
                    ),
                    lit(0),
                )
                == batch_no
            )
            df.filter(is_in_batch).write.parquet(f"{input_path}/{batch_no}")
    n_files = len(
        df.sparkSession.read.schema(df.schema)
        .parquet(input_path, recursiveFileLookup=True)
        .inputFiles()
    )
    if not n_files:
        df.write.parquet(f"{input_path}/empty")
    return StreamFolders(
        input_path,
        f"{folder}/output",
        f"{folder}/checkpoint",
        math.ceil(max(n_files, 1) / n_batches),
    )
