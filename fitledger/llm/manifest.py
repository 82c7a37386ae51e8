"""A Merkle tree over a dataset: the root hash commits to every row, and each row has a short inclusion proof.

Leaves are ranked by group and id. Each group has its own tree, whose root (a *subroot*) is a leaf of the upper tree.
The hierarchy uses a nested set model instead of pointers: each node stores the interval ``[lo, hi)`` of leaf ranks it
covers. A leaf's ancestors are the nodes whose intervals contain its rank, and its siblings at each level are the
ancestor's children whose intervals do not.
"""

import math
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from fitledger import limits
from fitledger.llm.frames import max_broadcast_join_bytes, saved
from fitledger.operators.joins import salted_join
from fitledger.operators.ranking import add_row_numbers
from fitledger.session import new_scratch_path, temporary_folder
from fitledger.sources import files

NODE_SCHEMA = """
    tree long, tree_size long, place long, lo long, hi long, digest string,
    children array<struct<lo long, hi long, digest string>>"""
# A range join bucket spans about one node at its level. Its width is capped within this range to limit leaves per task.
BUCKET_LEAVES = (64, 2**18)
BUCKETS_PER_TASK = 4
GROUP_BYTES = 32


@dataclass(frozen=True)
class ManifestLayout:
    """Tree configuration: the hashed columns, the sort and group columns, and the maximum children per node."""

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    id_col: str = "doc_id"
    group_col: str = "lang"
    arity: int = 8

    def __post_init__(self) -> None:
        if self.arity < 2:
            raise ValueError("A node must be able to have at least two children.")

    def leaf(self) -> Column:
        """Return a row's SHA-256 digest, serializing each value as ``<byte length>:<string>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.columns)
        return _hash(
            *(
                coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
                for value in values
            )
        )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored in ``folder``. The first ``group_levels`` levels above the leaves form the per-group trees."""

    spark: SparkSession
    folder: str
    layout: ManifestLayout
    id_type: str
    root: str | None
    n_leaves: int
    n_groups: int
    group_levels: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        metadata = files.read_json(spark, f"{folder}/manifest.json")
        layout = metadata.pop("layout")
        return cls(
            spark,
            folder,
            ManifestLayout(tuple(layout.pop("columns")), **layout),
            **metadata,
        )

    def nodes(self) -> DataFrame:
        """Read each node's ``level``, interval, ``digest`` and ``children``. Leaves are at level 0 and have an ``id``."""
        return self.spark.read.schema(
            f"{NODE_SCHEMA}, id {self.id_type}, level int"
        ).parquet(f"{self.folder}/nodes")

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the id, ``leaf``, ``subroot``, ``root`` and ``proof`` of each leaf, optionally filtered to ``ids``.

        A proof lists the ``left`` and ``right`` sibling digests at each level, from leaf to root. See ``fold``.
        """
        entries = self._entries()
        if ids is not None:
            entries = entries.join(ids.select(_key(self.layout.id_col)), "key", "semi")
        return self._with_proofs(entries.select("key", "entry.*"))

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify each row, returning the ``proofs`` columns, the recomputed root (``folded_root``) and ``verified``.

        A row is matched to the first leaf with the same id and digest, falling back to the first with the same id.
        Rows whose id is not in the manifest have no proof and fail verification.
        """
        actual = saved(
            df.select(
                _key(self.layout.id_col),
                self.layout.leaf().alias("digest"),
                _duplicate_id(),
            )
        )
        for name, join_keys in (("equal", ["key", "digest"]), ("namesake", ["key"])):
            first_entries = (
                self._entries().groupBy(*join_keys).agg(F.min("entry").alias(name))
            )
            actual = salted_join(actual, first_entries, join_keys, ["copy_no"], "left")
        matched = actual.withColumn("entry", coalesce("equal", "namesake"))
        with_proofs = self._with_proofs(
            matched.select("key", "digest", "entry.*"), "digest"
        )
        with_roots = with_proofs.withColumn(
            "folded_root", fold(col("digest"), col("proof"))
        ).drop("digest")
        return with_roots.withColumn(
            "verified", coalesce(col("folded_root") == col("root"), lit(False))
        )

    def differences(self, df: DataFrame) -> DataFrame:
        """Diff a full table against the manifest. Unlike ``verify``, this also detects deleted rows.

        Returns one row per changed id, with its counts of unmatched leaves (``n_missing``) and unmatched rows
        (``n_unlisted``). ``change`` is 'removed', 'added', or 'altered' if both counts are nonzero. Duplicates are
        counted, and ids are compared null-safely. Other columns are ignored. An empty table reports every id as removed.
        """
        expected = self._entries().select("key", "digest", lit(-1).alias("surplus"))
        actual = df.select(_key(self.layout.id_col), self.layout.leaf(), lit(1))
        count_diffs = (
            expected.union(actual)
            .groupBy("key", "digest")
            .agg(F.sum("surplus").alias("surplus"))
        )
        n_missing, n_unlisted = (
            F.sum(greatest(sign * col("surplus"), lit(0))) for sign in (-1, 1)
        )
        per_id = count_diffs.filter("surplus != 0").groupBy(
            col("key.id").alias(self.layout.id_col)
        )
        return per_id.agg(
            when(n_missing == 0, "added")
            .when(n_unlisted == 0, "removed")
            .otherwise("altered")
            .alias("change"),
            n_missing.alias("n_missing"),
            n_unlisted.alias("n_unlisted"),
        )

    def _entries(self) -> DataFrame:
        """Return one entry per leaf. Siblings share ancestors, so only the first (the ``anchor``) needs a lookup."""
        anchor = (col("lo") - col("place") % self.layout.arity).alias("anchor")
        entry = struct(col("lo").alias("rank"), anchor, col("digest").alias("leaf"))
        return (
            self.nodes()
            .filter(col("level") == 0)
            .select(_key("id"), "digest", entry.alias("entry"))
        )

    def _with_proofs(self, entries: DataFrame, *passthrough_cols: str) -> DataFrame:
        entries = saved(entries.select("*", _duplicate_id()))
        rank = col("rank")
        with_ancestors = salted_join(
            entries, self._ancestors(entries), ["anchor"], ["copy_no"], "left"
        )
        ancestors = when(rank.isNotNull(), coalesce("ancestors", array()))

        def get_sibling_digests(ancestor: Column) -> Column:
            left = F.filter(ancestor.children, lambda child: child.hi <= rank)
            right = F.filter(ancestor.children, lambda child: child.lo > rank)
            return struct(left.digest.alias("left"), right.digest.alias("right"))

        group_ancestors = F.filter(
            ancestors, lambda ancestor: ancestor.level <= self.group_levels
        )
        return with_ancestors.select(
            col("key.id").alias(self.layout.id_col),
            "leaf",
            coalesce(try_element_at(group_ancestors, lit(-1)).digest, "leaf").alias(
                "subroot"
            ),
            lit(self.root).cast("string").alias("root"),
            transform(ancestors, get_sibling_digests).alias("proof"),
            *passthrough_cols,
        )

    def _ancestors(self, entries: DataFrame) -> DataFrame:
        """Return the ancestors of each ``anchor`` in ascending level order.

        Uses a bucketed range join at each level. A node wider than a bucket is replicated to every bucket it overlaps,
        so even the root does not become a hot key.
        """
        widths = lit(self._bucket_widths()).cast("array<long>")
        width = get(widths, col("level") - 1)
        anchors = (
            entries.select("anchor")
            .dropna()
            .distinct()
            .select("anchor", posexplode(widths))
        )
        probes = anchors.select(
            "anchor",
            (col("pos") + 1).alias("level"),
            _div("anchor", "col").alias("bucket"),
        )
        buckets = explode(
            sequence(_div("lo", width), _div(col("hi") - 1, width))
        ).alias("bucket")
        internal_nodes = (
            self.nodes()
            .filter(col("level") > 0)
            .select("level", "lo", "hi", "digest", "children", buckets)
        )
        joined = probes.join(internal_nodes.hint("merge"), ["level", "bucket"]).filter(
            "lo <= anchor AND anchor < hi"
        )
        return joined.groupBy("anchor").agg(
            sort_array(collect_list(struct("level", "digest", "children"))).alias(
                "ancestors"
            )
        )

    def _bucket_widths(self) -> list[int]:
        arity, (min_cap, max_cap) = self.layout.arity, BUCKET_LEAVES
        max_width = min(
            max(
                self.n_leaves // (BUCKETS_PER_TASK * limits.task_count(self.spark)),
                min_cap,
            ),
            max_cap,
        )
        group_widths = [arity ** (level + 1) for level in range(self.group_levels)]
        upper_widths = [
            arity ** (level + 1) * self.n_leaves / self.n_groups
            for level in range(_tree_height(self.n_groups, arity))
        ]
        return [
            min(math.ceil(width), max_width) for width in group_widths + upper_widths
        ]


def build_manifest(
    df: DataFrame, layout: ManifestLayout = ManifestLayout(), folder: str | None = None
) -> Manifest:
    """Build a Merkle tree over ``df`` and write it to a new ``folder`` (default: shared scratch space).

    Leaves are sorted by id within each group. Each run of ``arity`` nodes (the last may be shorter) gets a parent whose
    digest is the SHA-256 of their concatenated hex digests, until one node remains. The subroots are then combined the
    same way, in the byte order of their groups.

    Null groups and ids sort first, and ties on id are broken by leaf digest. Duplicate rows produce duplicate leaves.
    Null and empty values hash differently, and values are never truncated. Other columns are ignored. An empty table
    has no nodes, and its root is None.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "manifest")
    group = struct(col(layout.group_col).alias("value")).alias("group")
    hashed = df.select(
        group,
        col(layout.id_col).alias("id"),
        layout.leaf().alias("digest"),
        _duplicate_id(),
    )
    with temporary_folder(spark, "ranks") as scratch:
        ranked = add_row_numbers(
            saved(hashed, scratch), [], ["group", "id", "digest", "copy_no"], "hi"
        )
        groups = ranked.groupBy("group").agg(
            F.min("hi").alias("first"), count("*").alias("tree_size")
        )
        groups = saved(add_row_numbers(groups, [], ["first"], "tree"), scratch)
        row_bytes = (
            zeroifnull(octet_length(col("group.value").cast("string"))) + GROUP_BYTES
        )
        totals = count("*"), F.sum("tree_size"), F.max("tree_size"), F.sum(row_bytes)
        n_groups, n_leaves, max_group_size, n_bytes = (
            total or 0 for total in groups.agg(*totals).first()
        )
        if n_bytes <= max_broadcast_join_bytes(spark):
            joined = ranked.join(broadcast(groups), "group")
        else:
            joined = salted_join(ranked, groups, ["group"], ["hi"])
        columns = (
            "tree",
            "tree_size",
            "hi - first AS place",
            "hi - 1 AS lo",
            "hi",
            "digest",
            "id",
        )
        leaves = _stored(joined.selectExpr(*columns), folder, 0)

    group_levels = _tree_height(max_group_size, layout.arity)
    subroots = _build_tree_levels(leaves, range(group_levels), layout.arity, folder)
    upper_leaves = subroots.selectExpr(
        "0L AS tree",
        f"{n_leaves}L AS tree_size",
        "tree - 1 AS place",
        "lo",
        "hi",
        "digest",
    )
    root = _build_tree_levels(
        upper_leaves,
        range(group_levels, group_levels + _tree_height(n_groups, layout.arity)),
        layout.arity,
        folder,
    )
    metadata = {
        "id_type": hashed.schema["id"].dataType.simpleString(),
        "root": root.agg(F.max("digest")).first()[0],
    }
    sizes = {"n_leaves": n_leaves, "n_groups": n_groups, "group_levels": group_levels}
    files.write_json(
        spark, f"{folder}/manifest.json", {"layout": asdict(layout)} | metadata | sizes
    )
    return Manifest.load(spark, folder)


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: _hash(concat_ws("", step["left"], acc, step["right"])),
    )


def _build_tree_levels(
    nodes: DataFrame, levels: range, arity: int, folder: str
) -> DataFrame:
    """Write the parent level of each of ``levels`` and return each tree's root, the lowest node covering all its leaves."""
    is_root = col("hi") - col("lo") == col("tree_size")
    level_dfs = [nodes]
    for level in levels:
        by_parent = (
            level_dfs[-1]
            .filter(~is_root)
            .groupBy("tree", "tree_size", _div("place", lit(arity)).alias("place"))
        )
        children = sort_array(collect_list(struct("lo", "hi", "digest"))).alias(
            "children"
        )
        parents = by_parent.agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"), children
        )
        hashed = parents.withColumn("digest", _hash(concat_ws("", "children.digest")))
        level_dfs.append(_stored(hashed, folder, level + 1))
    return reduce(
        DataFrame.union,
        (df.filter(is_root).select("tree", "lo", "hi", "digest") for df in level_dfs),
    )


def _stored(nodes: DataFrame, folder: str, level: int) -> DataFrame:
    nodes.write.parquet(path := f"{folder}/nodes/level={level}")
    return nodes.sparkSession.read.schema(nodes.schema).parquet(path)


def _tree_height(n_leaves: int, arity: int) -> int:
    return next(height for height in range(64) if arity**height >= n_leaves)


def _hash(*cols: Column) -> Column:
    return sha2(concat(*cols), 256)


def _div(dividend: Column | str, divisor: Column | str) -> Column:
    return call_function("div", dividend, divisor)


def _key(id_col: str) -> Column:
    """Wrap the id in a struct to make a null-safe join key."""
    return struct(col(id_col).alias("id")).alias("key")


def _duplicate_id() -> Column:
    """Return a unique row id for spreading duplicate rows across tasks. It is only stable once materialized."""
    return monotonically_increasing_id().alias("copy_no")
