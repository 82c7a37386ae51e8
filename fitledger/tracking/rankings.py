"""Search, rank and prune tracked runs."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    map_keys,
    max_by,
    struct,
)

from fitledger.functions.maps import drop_null_values
from fitledger.models.catalog import with_catalog
from fitledger.operators.metrics import METRICS
from fitledger.operators.ranking import highest, add_row_numbers, top_k
from fitledger.sources.stored import Table
from fitledger.tracking.fields import best_first_order, is_finished, metric, model_type

COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}


@dataclass(frozen=True)
class RunFilter:
    """Conditions combined with AND. ``metrics`` takes tuples like ``("rmse", "<", 3.5)``. Missing values never match."""

    experiments: Sequence[str] = ()
    model_types: Sequence[str] = ()
    status: str | None = None
    metrics: Sequence[tuple[str, str, float]] = ()
    params: Mapping[str, str] = field(default_factory=dict)
    tags: Mapping[str, str] = field(default_factory=dict)
    started_after: datetime | None = None
    started_within: timedelta | None = None

    def apply(self, runs: DataFrame) -> DataFrame:
        """Filter runs. ``started_within`` is relative to the table's latest start time, so results are reproducible."""
        conditions = [
            COMPARISONS[op](metric(name), bound) for name, op, bound in self.metrics
        ]
        conditions += [
            col("params")[name] == value for name, value in self.params.items()
        ]
        conditions += [col("tags")[name] == value for name, value in self.tags.items()]
        if self.experiments:
            conditions.append(col("experiment").isin(*self.experiments))
        if self.model_types:
            conditions.append(model_type().isin(*self.model_types))
        if self.status is not None:
            conditions.append(col("status") == self.status)
        if self.started_after is not None:
            conditions.append(
                col("start_time")
                > lit(self.started_after.isoformat()).cast("timestamp_ntz")
            )
        if self.started_within is not None:
            conditions.append(
                col("start_time")
                > runs.agg(F.max("start_time") - self.started_within).scalar()
            )
        for condition in conditions:
            runs = runs.filter(condition)
        return runs


def search(
    runs: DataFrame,
    run_filter: RunFilter,
    order_by: str = "r2_score",
    ascending: bool = False,
    limit: int = 10,
    show: Sequence[str] = ("r2_score", "rmse"),
) -> DataFrame:
    """Return each experiment's top ``limit`` matching runs by one metric, with the metrics in ``show`` as columns."""
    return _best_runs(
        run_filter.apply(runs),
        order_by,
        ascending,
        limit,
        "run_name",
        "start_time",
        *map(metric, show),
    )


def build_run_comparison(
    runs: DataFrame,
    metrics: Sequence[str],
    params: Sequence[str],
    order_by: str = "r2_score",
    ascending: bool = False,
    limit: int = 10,
) -> DataFrame:
    """Return each experiment's top runs of any status, with ``metric_<key>`` and ``param_<key>`` columns."""
    columns = [
        coalesce("run_name", lit("")).alias("run_name"),
        col("status"),
        *(metric(name).alias(f"metric_{name}") for name in metrics),
        *(col("params")[name].alias(f"param_{name}") for name in params),
    ]
    return _best_runs(runs, order_by, ascending, limit, *columns)


def compare_params(
    runs: DataFrame,
    order_by: str = "r2_score",
    ascending: bool = False,
    limit: int = 10,
) -> DataFrame:
    """Return each experiment's top runs of any status, with one row per run and parameter logged by any of them.

    ``varies`` flags parameters whose values differ across those runs. A missing value counts as a distinct value.
    """
    top_runs = _best_runs(
        runs, order_by, ascending, limit, drop_null_values("params").alias("params")
    )
    all_keys = array_distinct(
        flatten(collect_list(map_keys("params")).over(Window.partitionBy("experiment")))
    )
    value = col("param_value")
    window = Window.partitionBy("experiment", "param")
    varies = bool_or(value.isNull()).over(window) | (
        F.min(value).over(window) != F.max(value).over(window)
    )
    return (
        top_runs.withColumn("logged", all_keys)
        .withColumn("param", explode("logged"))
        .select(
            "run_id",
            "param",
            "experiment",
            "rank_no",
            col("params")[col("param")].alias("param_value"),
        )
        .withColumn("varies", varies)
    )


def param_table(
    runs: DataFrame,
    experiment: str,
    order_by: str = "r2_score",
    ascending: bool = False,
    limit: int = 10,
) -> DataFrame:
    """Return ``build_run_comparison`` for one experiment, with a column for every parameter its top runs logged."""
    exp_runs = runs.filter(col("experiment") == experiment)
    rows = (
        compare_params(exp_runs, order_by, ascending, limit)
        .select("param")
        .distinct()
        .collect()
    )
    return build_run_comparison(
        exp_runs,
        [order_by],
        sorted(row.param for row in rows),
        order_by,
        ascending,
        limit,
    )


def _best_runs(
    runs: DataFrame, order_by: str, ascending: bool, limit: int, *columns: Column | str
) -> DataFrame:
    projected = runs.select(
        "run_id",
        "experiment",
        metric(order_by).alias("score"),
        struct(*columns).alias("shown"),
    )
    top_runs = top_k(
        projected, ["experiment"], best_first_order("score", ascending), limit
    )
    return top_runs.select("run_id", "experiment", "rank_no", "shown.*")


def get_latest_runs_by_name(runs: DataFrame) -> DataFrame:
    """Return the most recently started run for each experiment and run name. Ties go to the lower id."""
    details = struct("run_id", "status", "start_time", metric("r2_score"))
    latest = max_by(details, struct("start_time", bitwise_not("run_id")))
    return (
        runs.filter(isnotnull("run_name"))
        .groupBy("experiment", "run_name")
        .agg(count("*").alias("n_runs"), latest.alias("newest"))
        .select("experiment", "run_name", "n_runs", "newest.*")
    )


def leaderboard(runs: DataFrame, limit: int = 5) -> DataFrame:
    """Return each experiment's top finished runs by R2, with their rank among the finished runs of all experiments."""
    display_cols = ["run_name", "r2_score", "rmse", "mae"]
    scored = runs.filter(is_finished()).select(
        "run_id", "experiment", "run_name", *map(metric, display_cols[1:])
    )
    scored = scored.filter(isnotnull("r2_score"))
    global_ranks = add_row_numbers(
        scored.select("run_id", "r2_score"),
        [],
        best_first_order("r2_score"),
        "overall_rank",
    )
    top_runs = top_k(scored, ["experiment"], best_first_order("r2_score"), limit)
    return top_runs.join(global_ranks.drop("r2_score"), "run_id").select(
        "run_id", "experiment", "rank_no", "overall_rank", *display_cols
    )


def best_per_family(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the finished run with the highest R2 for each experiment and model family."""
    scored = runs.filter(is_finished()).select(
        "run_id", "experiment", model_type(), metric("r2_score")
    )
    best_run = highest(
        struct("run_id", "model_type", "r2_score"), col("r2_score"), "run_id"
    )
    return (
        with_catalog(scored.filter(isnotnull("r2_score")), catalog)
        .groupBy("experiment", "model_family")
        .agg(count("*").alias("n_runs"), best_run.alias("best"))
        .select("experiment", "model_family", "n_runs", "best.*")
    )


def comparison_table(runs: DataFrame) -> DataFrame:
    """Rank finished runs by R2 within each experiment and flag the best R2, RMSE and MAE, including ties."""
    aggs = {
        "best_r2": (F.max, "r2_score"),
        "best_rmse": (F.min, "rmse"),
        "best_mae": (F.min, "mae"),
    }
    finished = runs.filter(is_finished()).select(
        "run_id", "experiment", *map(metric, METRICS)
    )
    ranked = add_row_numbers(
        finished, ["experiment"], best_first_order("r2_score"), "rank_no", aggs
    )
    flags = [
        coalesce(col(score) == col(best), lit(False)).alias(f"is_{best}")
        for best, (_, score) in aggs.items()
    ]
    return ranked.select("run_id", "experiment", "rank_no", *METRICS, *flags)


def get_runs_to_prune(
    runs: DataFrame, keep: int = 10, order_by: str = "r2_score", ascending: bool = False
) -> DataFrame:
    """Return the runs of any status outside their experiment's top ``keep``, with their rank."""
    scores = runs.select("run_id", "experiment", metric(order_by).alias("score"))
    ranked = add_row_numbers(
        scores, ["experiment"], best_first_order("score", ascending), "rank_no"
    )
    return ranked.filter(col("rank_no") > keep).select(
        "run_id", "experiment", "rank_no", col("score").alias(order_by)
    )


def prune(
    table: Table,
    keep: int = 10,
    order_by: str = "r2_score",
    ascending: bool = False,
    dry_run: bool = True,
) -> DataFrame:
    """Return the runs outside each experiment's top ``keep`` and delete them from the table unless ``dry_run`` is set.

    Retained runs are written as a new revision, so an interrupted job leaves the table intact.
    """
    runs = table.read()
    if not dry_run:
        retained = top_k(
            runs.withColumn("_score", metric(order_by)),
            ["experiment"],
            best_first_order("_score", ascending),
            keep,
        )
        table.replace(retained.select(*runs.columns))
    return get_runs_to_prune(runs, keep, order_by, ascending)
