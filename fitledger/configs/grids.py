"""Expand sweep axes such as ``model.alpha=0.1,1.0`` into jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    instr,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
)

from fitledger.functions.text import once

# A single row can expand to millions of jobs, so each grid is split into chunks that are expanded in separate tasks.
JOBS_PER_CHUNK = 10_000


def expand_grids(configs: DataFrame) -> DataFrame:
    """Return one row per combination of ``overrides``, with ``job_no``, ``choices`` (``setting=value``) and ``n_jobs``.

    The job number is decoded as a mixed-radix number with one digit per axis, the last axis varying fastest, which
    avoids cross joins. If a setting is repeated, its last occurrence is used. A configuration with no axes yields one job.
    """
    parsed_axes = transform(
        F.filter(
            coalesce("overrides", array()), lambda override: instr(override, "=") > 1
        ),
        lambda override: struct(
            split(override, "=", 2)[0].alias("setting"),
            split(split(override, "=", 2)[1], ",").alias("options"),
        ),
    )
    axes = col("axes")

    def axes_after(index: Column) -> Column:
        return F.slice(axes, index + 2, size(axes))

    def format_choice(axis: Column) -> Column:
        option_index = call_function("div", col("job_no"), axis.stride) % size(
            axis.options
        )
        return concat(axis.setting, lit("="), axis.options[option_index.cast("int")])

    last_job = least(col("first_job") + JOBS_PER_CHUNK, col("n_jobs")) - 1
    return (
        configs.select("config_id", once(parsed_axes).alias("axes"))
        .withColumn(
            "axes",
            F.filter(
                axes,
                lambda axis, index: ~array_contains(
                    axes_after(index).setting, axis.setting
                ),
            ),
        )
        .withColumn(
            "axes",
            transform(
                axes,
                lambda axis, index: axis.withField(
                    "stride", _grid_size(axes_after(index))
                ),
            ),
        )
        .withColumn("n_jobs", _grid_size(axes))
        .withColumn(
            "first_job",
            explode(sequence(lit(0), col("n_jobs") - 1, lit(JOBS_PER_CHUNK))),
        )
        .repartition("config_id", "first_job")
        .withColumn("job_no", explode(sequence("first_job", last_job)))
        .select(
            "config_id",
            "job_no",
            transform(axes, format_choice).alias("choices"),
            "n_jobs",
        )
    )


def _grid_size(axes: Column) -> Column:
    return aggregate(
        axes, lit(1).cast("bigint"), lambda acc, axis: acc * size(axis.options)
    )
