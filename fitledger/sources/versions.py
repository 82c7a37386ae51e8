"""Data directory versioning: record, compare and restore snapshots of a directory's files.

Executors hash and copy files in chunks, so no file has to fit in memory. Contents are deduplicated across versions in
a content-addressed store keyed by SHA-256. MD5 is used only for reporting, since it is vulnerable to collision attacks.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when, zeroifnull

from fitledger.operators.joins import repartition_across_cores
from fitledger.operators.profile import content_hash
from fitledger.sources import files
from fitledger.sources.folders import Folder
from fitledger.sources.stored import Revisions

DIGEST_COLUMNS = "file_path string, n_bytes bigint, checksum string, sha256 string"
VERSION_COLUMNS = "name string, n_files bigint, n_bytes bigint, checksum string"


class Version(NamedTuple):
    """Version metadata. ``checksum`` depends only on the paths and contents of the version's files."""

    name: str
    n_files: int
    n_bytes: int
    checksum: str


def file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the size, MD5 ``checksum`` and ``sha256`` of every file under a directory, without skipping any."""
    source = Folder.at(spark, source_dir)
    return repartition_across_cores(source.listing(spark), "file_path").mapInArrow(
        partial(_hash_files, source), DIGEST_COLUMNS
    )


def changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two ``file_digests`` results, classifying each path as added, deleted, modified or unchanged."""
    join_inputs = (
        df.select("file_path", struct("*").alias(side))
        for side, df in (("old", old_df), ("new", new_df))
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "deleted")
        .when(col("old.sha256") == col("new.sha256"), "unchanged")
        .otherwise("modified")
    )
    return DataFrame.join(*join_inputs, "file_path", "full").select(
        "file_path",
        change_type.alias("change_type"),
        *(col(f"{side}.n_bytes").alias(f"{side}_bytes") for side in ("old", "new")),
        *(col(f"{side}.checksum").alias(f"{side}_checksum") for side in ("old", "new")),
    )


class VersionStore:
    """Stores named, immutable versions under ``folder``. A version is committed only after all its blobs are stored."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._contents = Folder.at(spark, f"{folder}/contents")

    def record(self, source_dir: str, name: str) -> Version:
        """Snapshot the files under ``source_dir`` as a new version. Empty directories are not tracked."""
        source = Folder.at(self.spark, source_dir)
        revisions = self._revisions(name)
        if revisions.complete():
            raise ValueError(f"There is a version named '{name}' already.")
        if self._contents.uri.startswith(f"{source.uri}/"):
            raise ValueError(
                f"The versions of {source_dir} cannot be stored within it."
            )
        with revisions.create() as revision_path:
            file_digests(self.spark, source_dir).write.parquet(f"{revision_path}/files")
            manifest_df = self.spark.read.schema(DIGEST_COLUMNS).parquet(
                f"{revision_path}/files"
            )
            unique_files_df = repartition_across_cores(
                manifest_df.groupBy("sha256").agg(
                    F.min("file_path").alias("file_path")
                ),
                "sha256",
            )
            unique_files_df.mapInArrow(
                partial(_store_blobs, source, self._contents), unique_files_df.schema
            ).count()
            n_files, n_bytes = manifest_df.agg(
                count("*"), zeroifnull(F.sum("n_bytes"))
            ).first()
            version = Version(
                name,
                n_files,
                n_bytes,
                content_hash(manifest_df.select("file_path", "sha256")),
            )
            files.write_json(
                self.spark, f"{revision_path}/version.json", version._asdict()
            )
        return version

    def versions(self) -> list[Version]:
        names = map(unquote, files.list_names(self.spark, f"{self.folder}/versions"))
        revision_paths = (
            path for name in names for path in self._revisions(name).complete()
        )
        return [
            Version(**files.read_json(self.spark, f"{path}/version.json"))
            for path in revision_paths
        ]

    def listing(self, name: str) -> DataFrame:
        """Return a version's manifest, as produced by ``file_digests``."""
        if not (revision_paths := self._revisions(name).complete()):
            raise FileNotFoundError(
                f"There is no version named '{name}' in {self.folder}."
            )
        return self.spark.read.schema(DIGEST_COLUMNS).parquet(
            f"{revision_paths[0]}/files"
        )

    def compare(self, old_version: str, new_version: str) -> DataFrame:
        return changes(self.listing(old_version), self.listing(new_version))

    def restore(self, name: str, target_dir: str) -> int:
        """Restore a version to a new or empty directory, verifying each file's digest. Return the file count."""
        manifest_df = repartition_across_cores(self.listing(name), "file_path")
        if files.list_names(self.spark, target_dir):
            raise ValueError(f"{target_dir} is not empty.")
        target = Folder.at(self.spark, target_dir)
        return manifest_df.mapInArrow(
            partial(_restore_files, self._contents, target), DIGEST_COLUMNS
        ).count()

    def _revisions(self, name: str) -> Revisions:
        if not name.strip("."):
            raise ValueError(f"'{name}' cannot name a version.")
        return Revisions(self.spark, f"{self.folder}/versions/{quote(name, safe='')}")


def _hash_files(
    source: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def hash_file(file_path: str) -> dict[str, str | int]:
        md5 = hashlib.md5(usedforsecurity=False)
        sha256 = hashlib.sha256()
        n_bytes = 0
        for chunk in source.chunks(file_path):
            md5.update(chunk)
            sha256.update(chunk)
            n_bytes += len(chunk)
        return {
            "file_path": file_path,
            "n_bytes": n_bytes,
            "checksum": md5.hexdigest(),
            "sha256": sha256.hexdigest(),
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(hash_file, batch["file_path"].to_pylist()))
        )


def _store_blobs(
    source: Folder, contents: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each missing blob to a temporary path, then rename it, so failed or duplicate task attempts are safe."""
    for batch in batches:
        for row in batch.to_pylist():
            fs, path = contents.locate(_blob_path(row["sha256"]))
            if not fs.get_file_info(path).is_file:
                temp_path = f"{_blob_path(row['sha256'])}.{uuid.uuid4().hex}"
                contents.write(
                    temp_path, _verify_chunks(source.chunks(row["file_path"]), row)
                )
                fs.move(contents.locate(temp_path)[1], path)
        yield batch


def _restore_files(
    contents: Folder, target: Folder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            target.write(
                row["file_path"],
                _verify_chunks(contents.chunks(_blob_path(row["sha256"])), row),
            )
        yield batch


def _verify_chunks(
    chunks: Iterable[bytes], expected: dict[str, str]
) -> Iterator[bytes]:
    sha256 = hashlib.sha256()
    for chunk in chunks:
        sha256.update(chunk)
        yield chunk
    if sha256.hexdigest() != expected["sha256"]:
        raise OSError(
            f"The content of {expected['file_path']} has changed since it was hashed."
        )


def _blob_path(sha256: str) -> str:
    return f"{sha256[:2]}/{sha256}"
