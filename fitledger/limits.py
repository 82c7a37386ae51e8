"""Task and broadcast size limits, both configured through the Spark session."""

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.fitledger.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.fitledger.broadcastBytes"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task receives for one key, tree node or cell."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(256 * 2**20)))


def check_model_size(n_bytes: int, max_bytes: int) -> None:
    if n_bytes > max_bytes:
        raise ValueError(
            f"The model is outgrowing {BROADCAST_BYTES_KEY}. Raise it, or ask for fewer or shallower trees."
        )


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for compute-heavy stages, where input size understates the cost per row."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
