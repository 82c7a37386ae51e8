"""Read job history from a folder with one nested JSON file per run, named ``<job>_<run key>.json``.

File names and modification times determine which files are read. The job name and run key come from the contents.
"""

import re
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_if,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    replace,
    struct,
    substring_index,
    transform,
    try_url_decode,
    try_validate_utf8,
    when,
    zeroifnull,
)

from fitledger.functions.documents import with_parsed_json
from fitledger.functions.numbers import finite_or_null
from fitledger.monitoring.history import RUN, latest_runs
from fitledger.operators.joins import salted_join
from fitledger.operators.ranking import add_row_numbers
from fitledger.session import materialize
from fitledger.sources.folders import Folder
from fitledger.sources.stored import Table

DOCUMENT_SCHEMA = """
    pipeline_name string, run_id string, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds double,
    status string, metadata map<string, variant>,
    stages array<struct<
        stage_name string, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds double, status string,
        metrics map<string, double>, error string>>"""
# The usual run key format: the run's start date and time.
TIMESTAMP_PATTERN = "[0-9]{8}_[0-9]{6}"


class HistoryFiles(NamedTuple):
    """``runs`` follows the job history schema. ``damaged`` lists each invalid file's ``file_path`` and ``reason``."""

    runs: DataFrame
    damaged: DataFrame


def file_name(job_name: str, run_key: str) -> str:
    """Build a file name that identifies the job unambiguously, escaping underscores unless the key is a timestamp."""
    unsafe_chars = (
        r"[\x00-\x1f%/\\]"
        if re.fullmatch(TIMESTAMP_PATTERN, run_key)
        else r"[\x00-\x1f%/\\_]"
    )
    job_name, run_key = (
        re.sub(unsafe_chars, lambda match: f"%{ord(match[0]):02X}", part)
        for part in (job_name, run_key)
    )
    return f"{job_name}_{run_key}.json"


def read_history_files(
    spark: SparkSession,
    folder: str,
    job_name: str | None = None,
    limit: int | None = None,
) -> HistoryFiles:
    """Read the runs in a folder, optionally filtered to one job and to each job's ``limit`` most recently saved runs.

    A run's ``saved_at`` is its file's modification time, and ``save_id`` is ordered by that time and then by path.
    Files named for another job, or older than a job's latest ``limit`` valid files, are skipped. Files with ambiguous
    names, such as ``refit_by_hand_2.json``, are read to determine their job.
    """
    source = Folder.at(spark, folder)
    files = (
        source.listing(spark)
        .filter(col("file_path").endswith(".json"))
        .withColumn("named_job", _job_from_file_name())
    )
    if job_name is not None:
        files = files.filter(
            coalesce(
                col("named_job") == job_name, _base_name().startswith(f"{job_name}_")
            )
        )
    files = add_row_numbers(files, [], ["modified_at", "file_path"], "save_id")
    parsed_files = (
        _read_files(source, files)
        if limit is None
        else _read_latest_files(source, files, limit)
    )
    runs = parsed_files.filter(isnull("reason")).select("run.*")
    if job_name is not None:
        runs = runs.filter(col("job_name") == job_name)
    invalid_files = parsed_files.filter(isnotnull("reason")).select(
        "file_path", "reason"
    )
    return HistoryFiles(
        runs if limit is None else latest_runs(runs, limit).drop("recency_no"),
        invalid_files,
    )


def stage_rows(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per stage, with a 1-based ``stage_no``.

    A run with no stages produces one row with ``stage_no`` 0 and null stage columns.
    """
    stages = runs.select(
        "*", posexplode_outer(array_compact("stages")).alias("place", "stage")
    )
    return stages.select(
        *RUN,
        zeroifnull(col("place") + 1).alias("stage_no"),
        col("saved_at").alias("modified_at"),
        col("start_time").alias("run_start"),
        col("status").alias("run_status"),
        "stage.stage_name",
        col("stage.status").alias("stage_status"),
        finite_or_null(col("stage.duration_seconds")).alias("stage_seconds"),
        finite_or_null(col("stage.metrics")["r2_score"]).alias("r2_score"),
        "stage.error_message",
    )


def import_history(
    spark: SparkSession,
    folder: str,
    output_path: str,
    job_name: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Write the ``stage_rows`` of a folder's runs to the ``stages`` table, and list invalid files in ``quarantine``."""
    history = read_history_files(spark, folder, job_name, limit)
    stages_table = Table(spark, f"{output_path}/stages")
    Table(spark, f"{output_path}/quarantine").replace(history.damaged)
    stages_table.replace(stage_rows(history.runs))
    return stages_table.read()


def _base_name() -> Column:
    return substring_index("file_path", "/", -1)


def _job_from_file_name() -> Column:
    """Extract the job name from the file name, or return null if it is ambiguous."""
    pattern = rf"(?s)\A(.*(?=_{TIMESTAMP_PATTERN}\.json\z)|[^_]*(?=_[^_]*\z))"
    escaped = get(regexp_extract_all(_base_name(), lit(pattern)), 0)
    return coalesce(try_url_decode(replace(escaped, lit("+"), lit("%2B"))), escaped)


def _read_latest_files(source: Folder, files: DataFrame, limit: int) -> DataFrame:
    """Read each job's latest files. If some are invalid, read older ones in exponentially growing batches."""
    ranked = add_row_numbers(files, ["named_job"], [desc("save_id")], "age")
    pending_files = ranked.filter(isnull("named_job") | (col("age") <= limit))
    batches = []
    for iteration in count():
        batches.append(_read_files(source, pending_files))
        parsed_files = reduce(DataFrame.unionByName, batches)
        n_missing = limit - count_if(
            isnull("reason") & (col("run.job_name") == col("named_job"))
        )
        progress = parsed_files.groupBy("named_job").agg(
            F.max("age").alias("reached"), (n_missing * 2**iteration).alias("further")
        )
        candidates = salted_join(
            ranked, progress.filter("further > 0"), ["named_job"], ["save_id"]
        )
        pending_files = materialize(
            candidates.filter("age - reached BETWEEN 1 AND further").select(
                *ranked.columns
            )
        )
        if pending_files.isEmpty():
            return parsed_files


def _read_files(source: Folder, files: DataFrame) -> DataFrame:
    """Parse each file into a ``run`` column, setting ``reason`` if the file is invalid."""
    doc = col("doc")
    body = try_validate_utf8(col("content").cast("string"))
    reason = (
        when(col("n_bytes") == 0, "empty file")
        .when(isnull("body"), "not UTF-8")
        .when(doc.isNull(), "malformed JSON")
        .when(
            doc.pipeline_name.isNull() | doc.run_id.isNull(), "no job name or run key"
        )
        .when(doc.start_time.isNull() | doc.status.isNull(), "no start time or status")
    )
    stages = transform(
        doc.stages,
        lambda stage: stage.withField("error_message", stage.error).dropFields("error"),
    )
    run = struct(
        "save_id",
        doc.pipeline_name.alias("job_name"),
        doc.run_id.alias("run_key"),
        col("modified_at").alias("saved_at"),
        *(
            doc[name].alias(name)
            for name in ("start_time", "end_time", "duration_seconds", "status")
        ),
        stages.alias("stages"),
        doc.metadata.cast("map<string, string>").alias("details"),
    )
    documents = with_parsed_json(
        source.with_content(files).withColumn("body", body),
        DOCUMENT_SCHEMA,
        allow_nan=True,
    )
    return materialize(
        documents.select(*files.columns, run.alias("run"), reason.alias("reason"))
    )
