"""Markdown reports on results summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from fitledger.functions.text import fixed, markdown_header, markdown_row
from fitledger.operators.joins import repartition_across_cores
from fitledger.operators.metrics import METRICS
from fitledger.operators.ranking import highest, lowest
from fitledger.session import materialize
from fitledger.sources.report_files import parse_results
from fitledger.sources.stored import Table

SUMMARY_COLUMNS = (
    *("total_runs", "best_model", "best_r2", "worst_model", "worst_r2"),
    *("r2_spread", "avg_r2", "std_r2", "avg_rmse", "avg_mae"),
)


def summarize(results: DataFrame) -> DataFrame:
    """Compute summary statistics per ``report_id``, plus a ``ranking`` of runs by descending R2, then line number.

    Collecting a group is safe: it comes from one summary file, which was already loaded as a single column value.
    """
    r2_score = col("r2_score")
    ranking_entry = struct(
        r2_score.isNull(), -r2_score, "line_no", "run_name", *METRICS
    )
    return results.groupBy("report_id").agg(
        count("*").alias("total_runs"),
        highest(col("run_name"), r2_score, "line_no").alias("best_model"),
        F.max(r2_score).alias("best_r2"),
        lowest(col("run_name"), r2_score, "line_no").alias("worst_model"),
        F.min(r2_score).alias("worst_r2"),
        (F.max(r2_score) - F.min(r2_score)).alias("r2_spread"),
        avg(r2_score).alias("avg_r2"),
        stddev_samp(r2_score).alias("std_r2"),
        avg("rmse").alias("avg_rmse"),
        avg("mae").alias("avg_mae"),
        F.min("rmse").alias("best_rmse"),
        F.min("mae").alias("best_mae"),
        sort_array(collect_list(ranking_entry)).alias("ranking"),
    )


def markdown_report(title: str) -> Column:
    """Render a row of ``summarize`` as Markdown: an overview, then every run with the best values in bold."""

    def format_metric(value: Column, best_col: str, digits: int) -> Column:
        text = fixed(value, digits)
        return when(value == col(best_col), format_string("**%s**", text)).otherwise(
            text
        )

    def render_run_row(run: Column) -> Column:
        r2_score = format_metric(run.r2_score, "best_r2", 4)
        rmse = format_metric(run.rmse, "best_rmse", 3)
        return markdown_row(
            run.run_name,
            r2_score,
            rmse,
            format_metric(run.mae, "best_mae", 3),
            fixed(run.mape, 2),
        )

    overview = {
        "Runs": col("total_runs"),
        "Best model": col("best_model"),
        "Best R2": fixed("best_r2", 4),
        "Worst model": col("worst_model"),
        "Worst R2": fixed("worst_r2", 4),
        "Spread of R2": fixed("r2_spread", 4),
        "Mean R2": fixed("avg_r2", 4),
        "Sample deviation of R2": fixed("std_r2", 4),
        "Mean RMSE": fixed("avg_rmse", 3),
        "Mean MAE": fixed("avg_mae", 3),
    }
    return concat_ws(
        "\n",
        lit(f"# {title}\n"),
        markdown_header("Figure", "Value"),
        *(markdown_row(lit(label), value) for label, value in overview.items()),
        lit("\n## Runs by R2\n"),
        markdown_header("Model", "R2", "RMSE", "MAE", "MAPE (%)"),
        transform("ranking", render_run_row),
    )


def write_reports(
    report_files: DataFrame, output_dir: str, title: str = "Experiment report"
) -> DataFrame:
    """Write one report per results summary to ``<output_dir>/reports`` and return the summary statistics.

    Summaries that are missing or have no parsable line are listed in ``<output_dir>/skipped``.
    """
    spark = report_files.sparkSession
    summaries = materialize(
        repartition_across_cores(
            summarize(parse_results(report_files).rows), "report_id"
        )
    )
    Table(spark, f"{output_dir}/reports", "text", partition_by=["report_id"]).replace(
        summaries.select("report_id", markdown_report(title).alias("report"))
    )
    skip_reason = (
        when(isnull("body"), "missing").otherwise("no readable line").alias("reason")
    )
    result_files = report_files.filter(col("kind") == "results").select(
        "report_id", "file_path", skip_reason
    )
    Table(spark, f"{output_dir}/skipped").replace(
        result_files.join(summaries, "report_id", "anti")
    )
    return summaries.select("report_id", *SUMMARY_COLUMNS)
