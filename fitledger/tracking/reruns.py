"""Reproducibility checks for reruns: runs that share a name with an earlier run in the same experiment."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_zip_with,
    struct,
    when,
)

from fitledger import limits
from fitledger.functions.maps import map_or_empty
from fitledger.functions.numbers import finite_or_null, is_finite
from fitledger.operators.joins import (
    salted_join,
    replicate_to_shards,
    assign_shards,
    find_hot_keys,
)
from fitledger.operators.metrics import TOLERANCE
from fitledger.operators.profile import fingerprint
from fitledger.operators.ranking import with_previous_values
from fitledger.session import materialize
from fitledger.sources.schemas import KEY_COLUMN
from fitledger.tracking.fields import is_finished
from fitledger.tracking.predictions import deduplicate_predictions


def _with_previous_run(runs: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    named_runs = runs.filter(isnotnull("run_name")).select(
        "run_id", "experiment", "run_name", "start_time", *columns
    )
    return with_previous_values(
        named_runs,
        ["experiment", "run_name"],
        ["start_time", "run_id"],
        ["run_id", *columns],
    )


def _usable_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(is_finite("predicted")).select(
        "run_id", KEY_COLUMN, "predicted"
    )


def compare_records(runs: DataFrame) -> DataFrame:
    """Return the parameters and metrics that differ between each finished rerun and the previous finished run.

    Missing entries and non-finite metrics are treated as null. Metrics differing by less than ``TOLERANCE`` are equal.
    """

    def build_diff(params: Sequence[Column], metrics: Sequence[Column]) -> Column:
        names = ("old_param", "new_param", "old_metric", "new_metric")
        is_close = coalesce(
            F.abs(metrics[1] - metrics[0]) < TOLERANCE, equal_null(*metrics)
        )
        entry = struct(
            *(value.alias(name) for name, value in zip(names, (*params, *metrics)))
        )
        return when(~(equal_null(*params) & is_close), entry)

    null_params = [lit(None).cast("string")] * 2
    null_metrics = [lit(None).cast("double")] * 2
    diff_fns = {
        "params": lambda _, old, new: build_diff([old, new], null_metrics),
        "metrics": lambda _, old, new: build_diff(
            null_params, [finite_or_null(old), finite_or_null(new)]
        ),
    }
    sections = [
        struct(
            lit(section).alias("section"),
            map_zip_with(
                map_or_empty(f"prev_{section}"), map_or_empty(section), diff_fn
            ).alias("changes"),
        )
        for section, diff_fn in diff_fns.items()
    ]
    return (
        _with_previous_run(runs.filter(is_finished()), list(diff_fns))
        .select("run_id", "prev_run_id", inline(array(*sections)))
        .select(
            "run_id",
            "prev_run_id",
            "section",
            explode("changes").alias("entry", "change"),
        )
        .filter(isnotnull("change"))
        .select("run_id", "section", "entry", "prev_run_id", "change.*")
    )


def compare_predictions(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare each rerun's predictions by tract with those of the most recent earlier run that has predictions.

    The number of shuffle partitions scales with the row count, so task size stays bounded as the table grows.
    """
    spark = predictions.sparkSession
    valid_preds = _usable_predictions(predictions)
    run_key = ["run_id"]
    n_partitions = max(
        limits.task_count(spark),
        math.ceil(2 * predictions.count() / limits.rows_per_task(spark)),
    )
    deduped = deduplicate_predictions(
        valid_preds.repartition(n_partitions, "run_id", KEY_COLUMN)
    )
    run_metadata = runs.select("run_id", "experiment", "run_name", "start_time")
    pairs = _with_previous_run(
        materialize(
            run_metadata.join(valid_preds.select("run_id").distinct(), "run_id")
        )
    )

    # A run belongs to at most two pairs: as the newer run of one and the older run of the next.
    pairs_by_run = (
        pairs.select(struct("run_id", "prev_run_id").alias("pair"))
        .select(
            "pair", explode(array("pair.run_id", "pair.prev_run_id")).alias("run_id")
        )
        .groupBy("run_id")
        .agg(collect_list("pair").alias("pairs"))
    )
    hot_keys = materialize(find_hot_keys(valid_preds, run_key, [KEY_COLUMN]))
    join_keys = [*run_key, "shard"]
    deduped = assign_shards(
        deduped, hot_keys, run_key, [KEY_COLUMN], "shard"
    ).repartition(n_partitions, *join_keys)
    pairs_by_run = replicate_to_shards(
        pairs_by_run, hot_keys, run_key, "shard"
    ).repartition(n_partitions, *join_keys)
    is_newer = col("run_id") == col("pair.run_id")
    aligned = (
        deduped.join(pairs_by_run, join_keys)
        .select("run_id", KEY_COLUMN, "predicted", explode("pairs").alias("pair"))
        .repartition(n_partitions, "pair", KEY_COLUMN)
        .groupBy("pair", KEY_COLUMN)
        .agg(
            F.max(when(is_newer, col("predicted"))).alias("new"),
            F.max(when(~is_newer, col("predicted"))).alias("prev"),
        )
    )
    abs_diff = F.abs(col("new") - col("prev"))
    diff_stats = aligned.groupBy("pair.run_id", "pair.prev_run_id").agg(
        count(abs_diff).alias("n_common"),
        count_if(isnull("prev")).alias("n_only_new"),
        count_if(isnull("new")).alias("n_only_prev"),
        F.max(abs_diff).alias("max_abs_diff"),
    )
    has_same_keys = col("n_only_new") + col("n_only_prev") == 0
    return diff_stats.withColumn(
        "is_reproduced", has_same_keys & (col("max_abs_diff") < TOLERANCE)
    )


def prediction_fingerprints(predictions: DataFrame) -> DataFrame:
    """Return a content hash of each run's finite predictions and the lowest run id with the same hash.

    Matching hashes identify bit-identical results across all runs, regardless of name, without pairwise comparison.
    """
    hashes = materialize(
        fingerprint(
            deduplicate_predictions(_usable_predictions(predictions)), ["run_id"]
        )
    )
    first_runs = hashes.groupBy("fingerprint").agg(
        F.min("run_id").alias("first_run_id")
    )
    return salted_join(hashes, first_runs, ["fingerprint"], ["run_id"]).select(
        *hashes.columns, "first_run_id"
    )
