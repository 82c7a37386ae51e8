"""Job history with one nested document per save of a run. A run's latest save supersedes its earlier ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    nullif,
    size,
    try_divide,
    when,
    zeroifnull,
)

from fitledger.functions.numbers import finite_or_null
from fitledger.operators.joins import salted_join
from fitledger.operators.ranking import add_row_numbers, top_k
from fitledger.session import materialize
from fitledger.sources.stored import Table

RETAINED_RUNS = 100
RUN = ["job_name", "run_key"]


def _newest_first() -> list[Column]:
    return [desc("saved_at"), desc("save_id")]


def latest_saves(history: DataFrame) -> DataFrame:
    """Deduplicate the history, keeping the latest save of each run."""
    return top_k(history, RUN, _newest_first(), 1, "_age").drop("_age")


def latest_runs(history: DataFrame, limit: int) -> DataFrame:
    """Return each job's ``limit`` most recently saved runs, ranked by ``recency_no`` (1 is the latest)."""
    return top_k(
        latest_saves(history), ["job_name"], _newest_first(), limit, "recency_no"
    )


def save_outcomes(history: DataFrame, retained_runs: int = RETAINED_RUNS) -> DataFrame:
    """Label each save 'replaced' (its run has a later save), 'kept', or 'expired' (beyond the retention limit)."""
    saves = history.select("save_id", *RUN, "saved_at")
    ranked_saves = add_row_numbers(
        latest_saves(saves), ["job_name"], _newest_first(), "recency_no"
    )
    rank = col("recency_no")
    outcome = (
        when(rank.isNull(), "replaced")
        .when(rank <= retained_runs, "kept")
        .otherwise("expired")
    )
    return saves.join(
        ranked_saves.select("save_id", "recency_no"), "save_id", "left"
    ).select("save_id", *RUN, outcome.alias("outcome"), "recency_no")


class HistoryStore:
    """Stores the latest runs of each job as nested JSON."""

    def __init__(
        self, spark: SparkSession, folder: str, retained_runs: int = RETAINED_RUNS
    ):
        self.table = Table(spark, folder, "json")
        self.retained = retained_runs

    def upsert(self, saves: DataFrame) -> None:
        """Upsert saves, keeping the latest for each run and dropping runs beyond the retention limit."""
        combined = saves.unionByName(self.read()) if self.table.exists() else saves
        self.table.replace(latest_runs(combined, self.retained).drop("recency_no"))

    def read(self) -> DataFrame:
        return self.table.read()


def with_stage_counts(history: DataFrame) -> DataFrame:
    """Add each run's total and successful stage counts, total stage duration, and first stage failure."""
    stages = array_compact(coalesce("stages", array()))
    first_failure = get(F.filter(stages, lambda stage: stage.status == "failed"), 0)
    seconds = aggregate(
        stages,
        lit(0.0),
        lambda acc, stage: acc + zeroifnull(finite_or_null(stage.duration_seconds)),
    )
    return history.withColumns(
        {
            "stages_total": size(stages),
            "stages_ok": size(
                F.filter(stages, lambda stage: stage.status == "success")
            ),
            "stage_seconds": seconds,
            "failed_stage": first_failure.stage_name,
            "error_message": first_failure.error_message,
        }
    )


def recent_runs(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return each job's latest runs with their stage counts. Stage arrays are summarized before any shuffle."""
    summaries = with_stage_counts(history).drop("stages", "details")
    return latest_runs(summaries, limit).select(
        *(*RUN, "recency_no", "status", "duration_seconds"),
        *(
            "stages_total",
            "stages_ok",
            "stage_seconds",
            "failed_stage",
            "error_message",
        ),
    )


def job_statistics(history: DataFrame, retained_runs: int = RETAINED_RUNS) -> DataFrame:
    """Return each job's success rate, duration statistics and last run. A duration of 0 means it was not measured."""
    succeeded = col("status") == "success"
    duration = nullif(finite_or_null(col("duration_seconds")), lit(0.0))
    return (
        latest_runs(history, retained_runs)
        .groupBy("job_name")
        .agg(
            count("*").alias("total_runs"),
            count_if(succeeded).alias("successful_runs"),
            count_if(~succeeded).alias("failed_runs"),
            (100 * count_if(succeeded) / count("*")).alias("success_rate"),
            zeroifnull(avg(duration)).alias("average_duration"),
            zeroifnull(F.min(duration)).alias("min_duration"),
            zeroifnull(F.max(duration)).alias("max_duration"),
            min_by("run_key", "recency_no").alias("last_run_key"),
            min_by("status", "recency_no").alias("last_status"),
        )
    )


def stage_statistics(history: DataFrame) -> DataFrame:
    """Return execution counts, durations and share of the job's total time, per job and stage name."""
    seconds = finite_or_null(col("duration_seconds"))
    stage_stats = materialize(
        latest_saves(history)
        .select("job_name", inline("stages"))
        .filter(isnotnull("stage_name"))
        .groupBy("job_name", "stage_name")
        .agg(
            count("*").alias("n_executions"),
            count_if(col("status") == "success").alias("n_success"),
            count_if(col("status") == "failed").alias("n_failed"),
            zeroifnull(F.sum(seconds)).alias("total_seconds"),
            avg(seconds).alias("avg_seconds"),
            F.max(seconds).alias("max_seconds"),
        )
    )
    job_totals = stage_stats.groupBy("job_name").agg(
        F.sum("total_seconds").alias("job_seconds")
    )
    time_share = try_divide("total_seconds", "job_seconds").alias("time_share")
    return salted_join(stage_stats, job_totals, ["job_name"], ["stage_name"]).select(
        *stage_stats.columns, time_share
    )
