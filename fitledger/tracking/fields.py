"""Column expressions over the run table."""

from pyspark.sql import Column
from pyspark.sql.functions import asc, asc_nulls_last, col, desc_nulls_last

from fitledger.functions.numbers import finite_or_null

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"


def metric(name: str) -> Column:
    """Return a run's metric, or null if it is missing or not finite. NaN would otherwise sort above every real score."""
    return finite_or_null(col("metrics")[name]).alias(name)


def model_type() -> Column:
    return col("params")["model_type"].alias("model_type")


def is_finished() -> Column:
    return col("status") == FINISHED


def best_first_order(score_col: str, ascending: bool = False) -> list[Column]:
    """Order runs by a score column with nulls last, breaking ties by ascending ``run_id``."""
    return [
        asc_nulls_last(score_col) if ascending else desc_nulls_last(score_col),
        asc("run_id"),
    ]
