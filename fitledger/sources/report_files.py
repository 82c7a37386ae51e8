"""Parsers for small job reports: results summaries, metric documents, step files, notifications and health checks.

Each parser takes a DataFrame with ``report_id``, ``kind`` and ``body``, and returns the parsed and rejected records.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    transform_values,
    when,
)

from fitledger.functions.documents import (
    get_numeric_field,
    get_string_field,
    with_parsed_json,
)
from fitledger.functions.numbers import (
    DIGITS_PATTERN,
    decimal_value,
    parse_iso_timestamp,
)
from fitledger.functions.text import (
    parse_csv_line,
    explode_lines,
    once,
    remove_carriage_returns,
)
from fitledger.sources.formats import read_table, read_whole_files
from fitledger.sources.schemas import SCHEMAS

FILE_NAME_PATTERNS = {
    "results": r"results_summary.*\.csv\z",
    "metrics": r"/metrics\.json\z",
    "steps": r"\.tsv\z",
    "notification": r"/notification(s/[^/]+)?\.json\z",
    "health": r"/health\.json\z",
}
# Accepted header names for each results column, in order of precedence.
RESULT_COLUMN_ALIASES = {
    "run_name": ("model", "run_name"),
    "r2_score": ("test_r2", "r2_score"),
    "rmse": ("test_rmse", "rmse"),
    "mae": ("test_mae", "mae"),
    "mape": ("test_mape", "mape"),
    "train_time": ("training_time", "train_time"),
}
NOTIFICATION_TYPES = ("pipeline_complete", "pipeline_error", "experiment_summary")
# Covers all three notification types. best_model is a string in the first two and an object in the third.
NOTIFICATION_SCHEMA = """
    notification_type string, timestamp string,
    pipeline struct<name string, run_id string, duration_seconds double, failed_stage string>,
    experiment struct<name string, duration_seconds double>,
    error struct<type string>, metrics struct<r2_score double>, best_model variant"""
FAILURE_SCHEMA = """
    notification_type string, pipeline struct<name string, run_id string, failed_stage string>,
    error struct<type string, message string, traceback string>, context map<string, variant>"""
HEALTH_STATES = ("healthy", "degraded", "unhealthy")


class ParseResult(NamedTuple):
    """Parsed rows, plus rejected records with ``report_id``, ``line_no`` (0 for a whole file), ``reason`` and ``text``."""

    rows: DataFrame
    rejected: DataFrame


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """Read reports from a Parquet table, or scan a directory recursively and classify its files by name."""
    if path.endswith(".parquet"):
        return read_table(spark, path, SCHEMAS["report_files"])
    kind = coalesce(
        *(
            when(col("file_path").rlike(pattern), kind)
            for kind, pattern in FILE_NAME_PATTERNS.items()
        )
    )
    files_df = read_whole_files(
        spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.{csv,json,tsv}"),
        path,
    )
    return files_df.filter(kind.isNotNull()).select(
        col("path_id").alias("report_id"),
        kind.alias("kind"),
        "file_path",
        "modified_at",
        "body",
    )


def parse_results(report_files: DataFrame) -> ParseResult:
    """Parse results summaries into one row per data line, mapping header aliases to canonical column names."""
    summaries_df = _filter_by_kind(report_files, "results").withColumn(
        "body", remove_carriage_returns("body")
    )
    header = col("header")
    column_positions = [
        coalesce(*(nullif(array_position(header, name), lit(0)) for name in aliases))
        .cast("int")
        .alias(column)
        for column, aliases in RESULT_COLUMN_ALIASES.items()
    ]
    header_line = (length(regexp_extract("body", r"\A\n*", 0)) + 1).alias("header_line")
    layouts_df = summaries_df.withColumn(
        "header", once(parse_csv_line(regexp_extract("body", r"[^\n]+", 0)))
    ).withColumn(
        "layout",
        once(struct(header_line, size(header).alias("width"), *column_positions)),
    )
    lines_df = (
        explode_lines(layouts_df, "body", "report_id", "layout")
        .filter((col("line_no") > col("layout.header_line")) & (col("line") != ""))
        .withColumn("cells", once(parse_csv_line("line")))
    )
    has_expected_width = size("cells") == col("layout.width")
    run_name, *metric_cols = (
        get("cells", col("layout")[column] - 1) for column in RESULT_COLUMN_ALIASES
    )
    parsed_df = lines_df.filter(has_expected_width).select(
        "report_id",
        "line_no",
        nullif(run_name, lit("")),
        *map(decimal_value, metric_cols)
    )
    return ParseResult(
        parsed_df.toDF("report_id", "line_no", *RESULT_COLUMN_ALIASES),
        _rejected_lines(lines_df.filter(~has_expected_width), "wrong cell count"),
    )


def parse_metrics(report_files: DataFrame) -> ParseResult:
    """Parse metric documents and step files into one row per value, with ``metric``, ``step`` and ``metric_value``."""
    document_result = _parse_metric_documents(report_files)
    step_result = _parse_step_files(report_files)
    return ParseResult(
        document_result.rows.unionByName(step_result.rows),
        document_result.rejected.unionByName(step_result.rejected),
    )


def _parse_metric_documents(report_files: DataFrame) -> ParseResult:
    documents_df = with_parsed_json(
        _filter_by_kind(report_files, "metrics"), "map<string, double>"
    )
    metrics_df = documents_df.select(
        "report_id", explode("doc").alias("metric", "metric_value")
    )
    parsed_df = metrics_df.filter(isnotnull("metric_value")).select(
        "report_id",
        lit(0).alias("line_no"),
        "metric",
        lit(None).cast("bigint").alias("step"),
        "metric_value",
    )
    return ParseResult(
        parsed_df,
        _rejected_files(documents_df.filter(isnull("doc")), lit("malformed JSON")),
    )


def _parse_step_files(report_files: DataFrame) -> ParseResult:
    step_files_df = (
        _filter_by_kind(report_files, "steps")
        .withColumn("body", remove_carriage_returns(coalesce("body", lit(""))))
        .withColumn(
            "metric", once(regexp_extract("body", r"\Astep\t([^\t\n]+)(\n|\z)", 1))
        )
    )
    has_header = col("metric") != ""
    cells = split("line", "\t")
    lines_df = (
        explode_lines(step_files_df.filter(has_header), "body", "report_id", "metric")
        .filter((col("line_no") > 1) & (col("line") != ""))
        .withColumn(
            "step", when(cells[0].rlike(DIGITS_PATTERN), cells[0].try_cast("bigint"))
        )
        .withColumn(
            "metric_value", when(size(cells) == 2, decimal_value(get(cells, 1)))
        )
    )
    is_valid = isnotnull("step") & isnotnull("metric_value")
    return ParseResult(
        lines_df.filter(is_valid).select(
            "report_id", "line_no", "metric", "step", "metric_value"
        ),
        _rejected_files(
            step_files_df.filter(~has_header), lit("no step header")
        ).unionByName(
            _rejected_lines(lines_df.filter(~is_valid), "not a step and a number")
        ),
    )


def parse_notifications(report_files: DataFrame) -> ParseResult:
    """Flatten success, error and summary notifications into a common schema."""
    documents_df = with_parsed_json(
        _filter_by_kind(report_files, "notification"), NOTIFICATION_SCHEMA
    )
    doc = col("doc")
    is_known_type = coalesce(
        doc.notification_type.isin(*NOTIFICATION_TYPES), lit(False)
    )

    def select_by_type(
        pipeline_col: Column, summary_col: Column | None = None
    ) -> Column:
        return when(
            doc.notification_type == "experiment_summary", summary_col
        ).otherwise(pipeline_col)

    parsed_df = documents_df.filter(is_known_type).select(
        "report_id",
        doc.notification_type.alias("notification_type"),
        parse_iso_timestamp(doc.timestamp).alias("sent_at"),
        select_by_type(doc.pipeline["name"], doc.experiment["name"]).alias("subject"),
        select_by_type(doc.pipeline.run_id).alias("run_key"),
        select_by_type(
            doc.pipeline.duration_seconds, doc.experiment.duration_seconds
        ).alias("duration_seconds"),
        select_by_type(doc.pipeline.failed_stage).alias("failed_stage"),
        select_by_type(doc.error.type).alias("error_type"),
        select_by_type(
            get_string_field(doc.best_model, "$"),
            get_string_field(doc.best_model, "$.name"),
        ).alias("best_model"),
        select_by_type(
            doc.metrics.r2_score, get_numeric_field(doc.best_model, "$.r2_score")
        ).alias("r2_score"),
    )
    reason = when(doc.isNull(), "malformed JSON").otherwise("unknown notification type")
    return ParseResult(
        parsed_df, _rejected_files(documents_df.filter(~is_known_type), reason)
    )


def parse_failures(report_files: DataFrame) -> ParseResult:
    """Parse the full details of error notifications. Non-string ``context`` values are serialized as JSON."""
    documents_df = with_parsed_json(
        _filter_by_kind(report_files, "notification"), FAILURE_SCHEMA
    )
    doc = col("doc")
    parsed_df = documents_df.filter(doc.notification_type == "pipeline_error").select(
        "report_id",
        doc.pipeline["name"].alias("job_name"),
        doc.pipeline.run_id.alias("run_key"),
        doc.pipeline.failed_stage.alias("failed_stage"),
        doc.error.type.alias("error_type"),
        doc.error.message.alias("error_message"),
        doc.error.traceback.alias("traceback"),
        transform_values(doc.context, lambda _, value: value.cast("string")).alias(
            "context"
        ),
    )
    return ParseResult(
        parsed_df,
        _rejected_files(documents_df.filter(doc.isNull()), lit("malformed JSON")),
    )


def parse_health_checks(report_files: DataFrame) -> ParseResult:
    """Count services by status in each health document and report the worst status as the overall status."""
    documents_df = with_parsed_json(
        _filter_by_kind(report_files, "health"), "services array<variant>"
    ).withColumn(
        "states",
        transform(
            "doc.services", lambda service: get_string_field(service, "$.status")
        ),
    )

    def count_services(status: str) -> Column:
        return size(
            F.filter("states", lambda service_status: service_status == status)
        ).alias(status)

    overall_status = (
        when(col("unhealthy") > 0, "unhealthy")
        .when(col("degraded") > 0, "degraded")
        .otherwise("healthy")
    )
    parsed_df = (
        documents_df.filter(isnotnull("doc.services"))
        .select(
            "report_id",
            size("states").alias("total"),
            *map(count_services, HEALTH_STATES)
        )
        .withColumn("overall_status", overall_status)
    )
    reason = when(isnull("doc"), "malformed JSON").otherwise("no services array")
    return ParseResult(
        parsed_df, _rejected_files(documents_df.filter(isnull("doc.services")), reason)
    )


def _filter_by_kind(report_files: DataFrame, kind: str) -> DataFrame:
    return report_files.filter(col("kind") == kind).select("report_id", "body")


def _rejected_files(rejected_df: DataFrame, reason: Column) -> DataFrame:
    return rejected_df.select(
        "report_id",
        lit(0).alias("line_no"),
        reason.alias("reason"),
        col("body").alias("text"),
    )


def _rejected_lines(rejected_df: DataFrame, reason: str) -> DataFrame:
    return rejected_df.select(
        "report_id", "line_no", lit(reason).alias("reason"), col("line").alias("text")
    )
