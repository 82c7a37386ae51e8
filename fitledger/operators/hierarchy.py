"""Traversal of parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, struct, when

from fitledger.operators.joins import salted_join
from fitledger.session import materialize


def find_roots(df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return the key, ``root`` and ``depth`` of every row, excluding rows in a cycle and their descendants.

    A root is a row whose parent is null or not in the table. Uses pointer jumping: each row repeatedly replaces its
    ancestor pointer with that ancestor's own, so a chain of length n is resolved in log2(n) joins. Once an iteration
    resolves no new rows, only cycles are left.
    """
    known_keys = df.select(col(key_col).alias("ancestor"), lit(True).alias("is_known"))
    # Rows without a parent join on their own key to avoid skew on the null join key.
    edges = df.select(
        key_col, parent_col, coalesce(parent_col, key_col).alias("ancestor")
    )
    has_parent = isnotnull("is_known") & isnotnull(parent_col)
    pointers, n_pending = _checkpoint_and_count_pending(
        salted_join(edges, known_keys, ["ancestor"], [key_col], "left").select(
            key_col,
            when(has_parent, col(parent_col)).otherwise(col(key_col)).alias("ancestor"),
            has_parent.cast("bigint").alias("depth"),
            (~has_parent).alias("at_root"),
        )
    )
    prev_n_pending = None
    while n_pending not in (0, prev_n_pending):
        prev_n_pending = n_pending
        pointers, n_pending = _checkpoint_and_count_pending(
            _jump_pointers(pointers, key_col)
        )
    return pointers.filter("at_root").select(
        key_col, col("ancestor").alias("root"), col("depth").cast("int")
    )


def _jump_pointers(pointers: DataFrame, key_col: str) -> DataFrame:
    ancestors = pointers.select(
        col(key_col).alias("ancestor"),
        struct("ancestor", "depth", "at_root").alias("above"),
    )
    advanced = salted_join(
        pointers.filter("NOT at_root"), ancestors, ["ancestor"], [key_col]
    ).select(
        key_col,
        "above.ancestor",
        (col("depth") + col("above.depth")).alias("depth"),
        "above.at_root",
    )
    return pointers.filter("at_root").unionByName(advanced)


def _checkpoint_and_count_pending(pointers: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the pointers and count, in the same pass, those that have not reached a root."""
    observation = Observation()
    checkpointed = materialize(
        pointers.observe(observation, count_if(~col("at_root")).alias("waiting"))
    )
    return checkpointed, observation.get["waiting"]
