"""Notifications about experiments and job runs, each rendered as JSON, Markdown and plain text.

The JSON payloads match the schemas that ``sources.report_files.parse_notifications`` reads.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    format_string,
    get,
    lit,
    map_filter,
    nullif,
    regexp_extract_all,
    size,
    struct,
    to_json,
    transform,
    when,
)

from fitledger.functions.maps import map_or_empty, merge_maps, sorted_entries
from fitledger.functions.numbers import finite_or_null, is_finite
from fitledger.functions.text import fixed, markdown_header, markdown_row
from fitledger.monitoring.history import with_stage_counts
from fitledger.sources.ingest import quarantine_rejects
from fitledger.sources.report_files import parse_failures
from fitledger.sources.stored import Table
from fitledger.tracking.run_log import utc_now

SOURCE = "fitledger"
FORMATS = ("json", "markdown", "text")
FAILURE_FIELD_LABELS = {
    "job_name": "Job",
    "run_key": "Run",
    "failed_stage": "Stage",
    "error_type": "Error",
    "error_message": "Message",
}


def build_experiment_notifications(outcomes: DataFrame) -> DataFrame:
    """Add the rendered summary to each row of ``tracking.summaries.experiment_outcomes``."""
    results = transform(
        "top_runs",
        lambda run: struct(
            coalesce(run.run_name, run.run_id.cast("string")).alias("name"),
            *(
                run[field].alias(field)
                for field in ("run_id", "r2_score", "rmse", "mae")
            ),
        ),
    )
    payload = _render_json(
        "complete",
        "experiment_summary",
        struct(col("experiment").alias("name"), "duration_seconds").alias("experiment"),
        struct("total", "successful", "failed", "success_rate", "alert").alias(
            "summary"
        ),
        get(results, 0).alias("best_model"),
        results.alias("all_results"),
    )
    fields = {
        "Runs": col("total"),
        "Finished": col("successful"),
        "Failed": col("failed"),
        "Success rate (%)": fixed("success_rate", 1),
    }
    top_run_lines = transform(
        results, lambda run: format_string("%s: R2 %.4f", run["name"], run.r2_score)
    )
    title = format_string("%s: experiment %s", "alert", "experiment")
    return outcomes.withColumns(
        {"json": payload, **_render_text_formats(title, fields, top_run_lines)}
    )


def build_job_run_notifications(history: DataFrame) -> DataFrame:
    """Build a success or error notification for every completed run in the job history.

    If a run's details contain a ``traceback``, it is included in all three formats.
    """
    completed = with_stage_counts(
        history.filter(col("status").isin("success", "failed"))
    )
    succeeded = col("status") == "success"
    # Merge the metrics of all stages; on duplicate keys, the last stage takes precedence.
    metrics = aggregate(
        "stages",
        create_map().cast("map<string, double>"),
        lambda acc, stage: merge_maps(acc, stage.metrics),
    )
    run_cols = (col("job_name").alias("name"), col("run_key").alias("run_id"))
    duration = finite_or_null(col("duration_seconds")).alias("duration_seconds")
    success_json = _render_json(
        "success",
        "pipeline_complete",
        struct(
            *run_cols,
            duration,
            col("stages_ok").alias("stages_completed"),
            "stages_total",
        ).alias("pipeline"),
        col("metrics"),
        col("details")["model"].alias("best_model"),
    )
    traceback = col("details")["traceback"].alias("traceback")
    error = struct(
        col("details")["error_type"].alias("type"),
        col("error_message").alias("message"),
        traceback,
    )
    failure_json = _render_json(
        "error",
        "pipeline_error",
        struct(*run_cols, "failed_stage").alias("pipeline"),
        error.alias("error"),
        map_filter("details", lambda key, _: key != "traceback").alias("context"),
    )
    fields = {
        "Run": col("run_key"),
        "Seconds": fixed(duration, 2),
        "Stages completed": format_string("%d of %d", "stages_ok", "stages_total"),
        "Failed stage": col("failed_stage"),
        "Error": col("error_message"),
    }
    metric_lines = transform(
        sorted_entries("metrics"),
        lambda kv: format_string("%s: %.4f", kv.key, kv.value),
    )
    title = format_string(
        "Job %s %s", "job_name", when(succeeded, "succeeded").otherwise("failed")
    )
    return completed.withColumn(
        "metrics", map_filter(map_or_empty(metrics), lambda _, v: is_finite(v))
    ).withColumns(
        {
            "notification_type": when(succeeded, "pipeline_complete").otherwise(
                "pipeline_error"
            ),
            "json": when(succeeded, success_json).otherwise(failure_json),
            **_render_text_formats(title, fields, metric_lines, traceback),
        }
    )


def write_failure_reports(report_files: DataFrame, output_dir: str) -> DataFrame:
    """Write a report for every error notification to ``<output_dir>/reports``, as ``plain_text`` and ``markdown``.

    Both include the notification's full message, context and traceback. Malformed documents go to
    ``<output_dir>/quarantine``.
    """
    failures = quarantine_rejects(parse_failures(report_files), output_dir)
    context = transform(
        sorted_entries("context"), lambda kv: concat_ws(": ", kv.key, kv.value)
    )
    bullets = transform(context, lambda line: concat(lit("- "), line))
    has_context = size(context) > 0
    tracebacks = _traceback_sections(col("traceback"))

    def render_report(
        title: str, label_template: str, heading: str, traceback: Column
    ) -> Column:
        fields = (
            concat(lit(label_template.format(label)), column)
            for column, label in FAILURE_FIELD_LABELS.items()
        )
        return concat_ws(
            "\n",
            lit(title),
            *fields,
            when(has_context, heading),
            bullets,
            traceback,
            lit(""),
        )

    report_cols = {
        "plain_text": render_report(
            "Failure report\n", "{}: ", "\nContext:", tracebacks["text"]
        ),
        "markdown": render_report(
            "# Failure report\n", "- **{}:** ", "\n## Context\n", tracebacks["markdown"]
        ),
    }
    reports_table = Table(report_files.sparkSession, f"{output_dir}/reports")
    reports_table.replace(failures.withColumns(report_cols).drop("context"))
    return reports_table.read()


def send(notifications: DataFrame, outbox_dir: str) -> None:
    """Append notifications as text files under ``outbox_dir``, partitioned by format.

    File names are not based on timestamps, so notifications sent in the same second cannot overwrite each other.
    """
    messages = notifications.select(*FORMATS).unpivot(
        [], list(FORMATS), "format", "notification"
    )
    Table(
        notifications.sparkSession, outbox_dir, "text", partition_by=["format"]
    ).append(messages)


def _render_json(status: str, notification_type: str, *fields: Column) -> Column:
    envelope = {
        "status": status,
        "notification_type": notification_type,
        "timestamp": utc_now().isoformat(),
        "source": SOURCE,
    }
    return to_json(
        struct(*(lit(value).alias(name) for name, value in envelope.items()), *fields)
    )


def _traceback_sections(traceback: Column) -> dict[str, Column]:
    """Render the traceback section as Markdown and plain text; both are null if the traceback is null or empty."""
    traceback = nullif(traceback, lit(""))
    # A Markdown code fence must be longer than any sequence of backticks it encloses.
    longest_backticks = array_max(
        array_append(regexp_extract_all(traceback, lit("`+"), 0), "``")
    )
    fence = concat(lit("\n`"), longest_backticks)
    return {
        "markdown": concat(lit("\n## Traceback\n"), fence, lit("\n"), traceback, fence),
        "text": concat(lit("\nTraceback:\n"), traceback),
    }


def _render_text_formats(
    title: Column,
    fields: Mapping[str, Column],
    items: Column,
    traceback: Column | None = None,
) -> dict[str, Column]:
    """Render a title, the non-null fields, a bullet list and an optional traceback as Markdown and plain text."""
    blank_line = lit("")
    tracebacks = _traceback_sections(lit("") if traceback is None else traceback)
    bullets = transform(items, lambda item: concat(lit("- "), item))
    rows = [
        when(value.isNotNull(), markdown_row(lit(label), value))
        for label, value in fields.items()
    ]
    lines = [
        concat(lit(f"{label}: "), value.cast("string"))
        for label, value in fields.items()
    ]
    heading, header = concat(lit("# "), title), markdown_header("Item", "Value")
    return {
        "markdown": concat_ws(
            "\n",
            heading,
            blank_line,
            header,
            *rows,
            blank_line,
            bullets,
            tracebacks["markdown"],
            blank_line,
        ),
        "text": concat_ws("\n", title, *lines, bullets, tracebacks["text"], blank_line),
    }
