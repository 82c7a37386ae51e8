"""A streaming source for JSON files arriving in a folder, supporting any file name and any number of files."""

import math
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from fitledger import limits
from fitledger.session import materialize
from fitledger.sources import files
from fitledger.sources.folders import Folder
from fitledger.streaming.folders import StreamFolders

MANIFEST_COLUMNS = "file_path string, n_bytes bigint"


class DocumentStreamSource:
    """Executors record new files in manifests under the checkpoint, and each batch reads the files in its manifests.

    Spark's built-in file source would skip hidden files and keep an entry on the driver for every file ever seen.
    """

    def __init__(self, spark: SparkSession, folders: StreamFolders):
        self.spark = spark
        self.folders = folders
        self._folder = Folder.at(spark, folders.input)
        self._lists = f"{folders.checkpoint}/lists"
        self._lists_per_batch = math.ceil(
            folders.files_per_batch / limits.rows_per_task(spark)
        )

    def stream(self) -> DataFrame:
        """Return a stream with the ``file_path`` and full ``body`` of each non-empty file.

        A polling stream triggers a batch on every poll, even with no data, so that it can call ``list_arrivals``.
        """
        self.list_arrivals()
        manifest_folders = replace(
            self.folders, input=self._lists, files_per_batch=self._lists_per_batch
        )
        documents_df = self._folder.with_content(
            manifest_folders.read(self.spark, MANIFEST_COLUMNS)
        ).select(
            concat(lit(f"{self._folder.uri}/"), "file_path").alias("file_path"),
            col("content").cast("string").alias("body"),
        )
        if not self.folders.poll_interval:
            return documents_df
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return documents_df.union(
            heartbeat_df.filter(col("value") < 0).select(lit(""), lit(""))
        )

    def list_arrivals(self) -> None:
        """Write manifests for newly discovered files. Files with similar arrival times share a manifest."""
        new_files_df = self._folder.listing(self.spark).filter(
            col("file_path").endswith(".json") & (col("n_bytes") > 0)
        )
        if has_manifests := files.exists(self.spark, self._lists):
            known_files_df = self.spark.read.schema(MANIFEST_COLUMNS).parquet(
                self._lists, recursiveFileLookup=True
            )
            new_files_df = materialize(
                new_files_df.join(known_files_df, "file_path", "anti")
            )
        files_per_manifest = self.folders.files_per_batch // self._lists_per_batch
        if (
            n_manifests := math.ceil(new_files_df.count() / files_per_manifest)
        ) or not has_manifests:
            sort_cols = "modified_at", "file_path"
            n_partitions = math.ceil(
                max(n_manifests, 1)
                / max(limits.rows_per_task(self.spark) // files_per_manifest, 1)
            )
            sorted_df = (
                new_files_df.repartitionByRange(n_partitions, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .drop("modified_at")
            )
            # Use a unique folder so that a later write cannot commit partial output from an interrupted one.
            sorted_df.write.option("maxRecordsPerFile", files_per_manifest).parquet(
                f"{self._lists}/{uuid.uuid4().hex}"
            )
