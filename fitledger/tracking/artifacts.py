"""Files and documents attached to tracked runs.

Artifacts are numerous and mostly small, so they are stored as rows keyed by run and path rather than as files.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    desc,
    get,
    isnull,
    length,
    lit,
    md5,
    shiftrightunsigned,
    size,
    split,
    when,
    xxhash64,
)

from fitledger.operators.ranking import top_k
from fitledger.session import create_local_df
from fitledger.sources import files
from fitledger.sources.folders import Folder
from fitledger.sources.schemas import SCHEMAS
from fitledger.sources.stored import KeyedTable, Table
from fitledger.tracking.fields import FINISHED
from fitledger.tracking.run_log import RunLog

ARTIFACT_COLUMNS = "run_id bigint, artifact_path string, content binary"
FORBIDDEN_SEGMENTS = ("", ".", "..")


class ArtifactStore:
    """Stores artifacts for the runs in a log. Attaching to a run's existing path overwrites only that artifact."""

    def __init__(self, log: RunLog):
        self.log, self.spark = log, log.spark
        self.artifacts = KeyedTable(
            log.spark, f"{log.folder}/artifacts", ["run_id", "artifact_path"]
        )
        self.rejected = Table(log.spark, f"{log.folder}/rejected_files")

    def attach_files(self, run_id: int, path: str, under: str | None = None) -> None:
        """Attach a file by name, or all files below a folder by relative path, optionally in the subfolder ``under``."""
        self.log.get(run_id)
        prefix = "" if under is None else f"{_validate_artifact_path(under)}/"
        source = Folder.at(self.spark, path)
        if files.is_file(self.spark, path):
            parent, _, name = source.uri.rpartition("/")
            file_entry = {"file_path": name, "n_bytes": files.size(self.spark, path)}
            source = Folder(f"{parent}/")
            listing_df = create_local_df(
                self.spark, [file_entry], "file_path string, n_bytes bigint"
            )
        else:
            listing_df = source.listing(self.spark)
        key_cols = lit(run_id).cast("bigint").alias("run_id"), concat(
            lit(prefix), "file_path"
        ).alias("artifact_path")
        self.artifacts.upsert(
            source.with_content(listing_df).select(*key_cols, "content")
        )

    def attach_document(
        self, run_id: int, artifact_path: str, document: Mapping[str, Any]
    ) -> None:
        """Attach a mapping as a JSON document."""
        self.log.get(run_id)
        row = {
            "run_id": run_id,
            "artifact_path": _validate_artifact_path(artifact_path),
            "content": files.serialize_json(document).encode(),
        }
        self.artifacts.upsert(create_local_df(self.spark, [row], ARTIFACT_COLUMNS))

    def import_files(self, report_files_df: DataFrame) -> None:
        """Attach each file to the run named in its ``file_path``: ``<experiment>/<run name>/<artifact path>``.

        The run is created unless already imported. Duplicate paths resolve to the newest file, then the highest id.
        Files with a null body or an invalid path are appended to the ``rejected`` table with the reason.
        """
        segments = split("file_path", "/")
        parts = split("file_path", "/", 3)
        reason = (
            when(isnull("body"), "no body")
            .when(size(segments) < 3, "no experiment and run in the path")
            .when(
                arrays_overlap(segments, lit(list(FORBIDDEN_SEGMENTS))),
                "empty or relative path segment",
            )
        )
        self.rejected.append(
            report_files_df.select(
                "report_id", "file_path", reason.alias("reason")
            ).dropna()
        )
        valid_df = report_files_df.filter(reason.isNull()).withColumns(
            {
                name: get(parts, index)
                for index, name in enumerate(
                    ("experiment", "run_name", "artifact_path")
                )
            }
        )
        valid_df = valid_df.withColumn(
            "run_id", shiftrightunsigned(xxhash64("experiment", "run_name"), 1)
        )

        artifact_uri = concat(
            lit(f"{files.qualify_path(self.spark, self.artifacts.root)}#run_id="),
            "run_id",
        )
        runs_df = valid_df.groupBy("run_id", "experiment", "run_name").agg(
            F.min("modified_at").alias("start_time"),
            F.max("modified_at").alias("end_time"),
        )
        runs_df = runs_df.withColumns(
            {"status": lit(FINISHED), "artifact_uri": artifact_uri}
        )
        runs_df = create_local_df(self.spark, [], SCHEMAS["runs"]).unionByName(
            runs_df, allowMissingColumns=True
        )
        self.log.runs.upsert(runs_df.join(self.log.read(), "run_id", "anti"))
        latest_df = top_k(
            valid_df, ["file_path"], [desc("modified_at"), desc("report_id")], 1
        )
        self.artifacts.upsert(
            latest_df.select(
                "run_id", "artifact_path", col("body").cast("binary").alias("content")
            )
        )

    def listing(self, run_id: int | None = None) -> DataFrame:
        """List the artifacts of one run or all runs, with experiment, run name, size and MD5 ``checksum``."""
        artifacts_df = (
            self._stored()
            if run_id is None
            else self._stored().filter(col("run_id") == run_id)
        )
        metadata_cols = length("content").cast("bigint").alias("n_bytes"), md5(
            "content"
        ).alias("checksum")
        run_names_df = self.log.read().select("run_id", "experiment", "run_name")
        return run_names_df.join(
            artifacts_df.select("run_id", "artifact_path", *metadata_cols), "run_id"
        )

    def read(self, run_id: int, artifact_path: str) -> bytes:
        row = (
            self._stored()
            .filter((col("run_id") == run_id) & (col("artifact_path") == artifact_path))
            .first()
        )
        if row is None:
            raise FileNotFoundError(
                f"The run {run_id} has no artifact '{artifact_path}'."
            )
        return bytes(row.content)

    def _stored(self) -> DataFrame:
        return (
            self.artifacts.read()
            if self.artifacts.exists()
            else create_local_df(self.spark, [], ARTIFACT_COLUMNS)
        )


def _validate_artifact_path(artifact_path: str) -> str:
    if set(artifact_path.split("/")) & set(FORBIDDEN_SEGMENTS):
        raise ValueError(f"'{artifact_path}' has an empty or relative segment.")
    return artifact_path
