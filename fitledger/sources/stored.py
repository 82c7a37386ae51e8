"""Output tables with atomic writes and immutable revisions.

Overwriting a directory deletes the old data before the new data is committed. Instead, each write goes to a new
numbered subdirectory, a *revision*, which becomes visible only once its commit marker exists. A failed write therefore
leaves the table unchanged. Nothing is deleted; ``Table.superseded`` lists the revisions that can be expired. Each table
supports only one writer at a time.
"""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from fitledger.operators.joins import salted_join
from fitledger.operators.ranking import top_k
from fitledger.sources import files
from fitledger.sources.formats import FORMAT_OPTIONS

# Compact a keyed table into a single revision after this many upserts to limit read amplification.
COMPACT_AFTER = 64


class Revisions:
    """Manages the numbered revision directories under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def complete(self) -> list[str]:
        """Return the paths of committed revisions, oldest first."""
        return [f"{self.root}/revision={name}" for name in self._markers()]

    @contextmanager
    def create(self, kind: str = "full") -> Iterator[str]:
        """Yield the path of a new revision and commit it only if the block exits without an error."""
        next_number = (
            max((int(name.partition("-")[0]) for name in self._markers()), default=0)
            + 1
        )
        name = f"{next_number:09d}-{uuid.uuid4().hex[:8]}-{kind}"
        yield f"{self.root}/revision={name}"
        files.write_bytes(self.spark, f"{self.root}/_complete/{name}", b"")

    def _markers(self) -> list[str]:
        return files.list_names(self.spark, f"{self.root}/_complete")


class Table:
    """A file-backed table that supports atomic replace and append."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self.partition_by = partition_by
        self._options = FORMAT_OPTIONS.get(file_format, {})
        self._revisions = Revisions(spark, root)
        self._writing = threading.RLock()

    def exists(self) -> bool:
        return bool(self._revisions.complete())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        live_paths = self._live()
        if not live_paths:
            raise FileNotFoundError(f"There is no stored table at {self.root}.")
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{live_paths[-1]}/_schema.json")
        ).add("revision", "string")
        reader = self.spark.read.schema(schema).options(
            basePath=self.root, **self._options
        )
        df = reader.format(self.file_format).load(live_paths)
        return (self._current(df) if len(live_paths) > 1 else df).select(
            *schema.names[:-1]
        )

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, "full")

    def append(self, rows: DataFrame) -> None:
        self._write(rows, "more")

    def append_once(self, idempotency_key: str, rows: Callable[[], DataFrame]) -> None:
        """Append unless a write with the same ``idempotency_key`` has already been committed."""
        if not any(
            path.endswith(f"-{idempotency_key}-more")
            for path in self._revisions.complete()
        ):
            self._write(rows(), f"{idempotency_key}-more")

    def superseded(self) -> list[str]:
        """Return the paths of revisions that are no longer part of the current snapshot."""
        committed_paths = self._revisions.complete()
        return committed_paths[: len(committed_paths) - len(self._live())]

    def _live(self) -> list[str]:
        committed_paths = self._revisions.complete()
        return committed_paths[
            max(
                (i for i, path in enumerate(committed_paths) if path.endswith("full")),
                default=0,
            ) :
        ]

    def _current(self, rows: DataFrame) -> DataFrame:
        return rows

    def _write(self, rows: DataFrame, kind: str) -> None:
        with self._writing, self._revisions.create(kind) as path:
            writer = rows.write.options(**self._options).partitionBy(*self.partition_by)
            writer.format(self.file_format).save(path)
            files.write_json(
                self.spark, f"{path}/_schema.json", rows.schema.jsonValue()
            )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only changed rows; reads return the latest per key."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]):
        super().__init__(spark, root)
        self.key = list(key)

    def upsert(self, rows: DataFrame) -> None:
        with self._writing:
            self.append(rows)
            if len(self._live()) > COMPACT_AFTER:
                self.replace(self.arrange(self.read()))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for the table's preferred storage layout. This is a no-op by default."""
        return rows

    def _current(self, rows: DataFrame) -> DataFrame:
        return top_k(rows, self.key, [desc("revision")], 1, "_age")


class GroupedTable(KeyedTable):
    """A table with multiple rows per key, where an upsert replaces all rows for each incoming key.

    ``arrange`` range-partitions rows by key and ``member``. Filters on a key can then use Parquet statistics for data
    skipping, without needing a directory per key or writing all rows of a skewed key to a single file.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], member: str):
        super().__init__(spark, root, key)
        self.member = member

    def arrange(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*self.key, self.member)

    def _current(self, rows: DataFrame) -> DataFrame:
        latest_revisions_df = rows.groupBy(*self.key).agg(
            F.max("revision").alias("revision")
        )
        return salted_join(
            rows, latest_revisions_df, [*self.key, "revision"], [self.member], "semi"
        )

    def _write(self, rows: DataFrame, kind: str) -> None:
        super()._write(rows.sortWithinPartitions(*self.key, self.member), kind)
