"""Build a prefix trie over conversation turns and compute the tokens saved by prefix sharing.

Each conversation is encoded as a *path* of fixed-size steps, with one digest per turn. Sorting by path makes the
conversations under each node contiguous. Sampled *splitters* range-partition the paths into shards, so any node that
spans multiple shards lies on a splitter's path. The trie of splitter paths, the *skeleton*, is broadcast. Each task
sorts one shard and emits final results for non-skeleton nodes and partial aggregates for skeleton nodes, which are
merged in a single aggregation. Splitters include an id, so even identical conversations can spread across shards.

Very long conversations are split into *segments*, each with its own path. Every segment except the last ends in a
*stub*, a placeholder for its descendants. Every segment except the first starts with a *head*, a step whose digest
also covers all preceding turns.
"""

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from fitledger import limits
from fitledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    strings_to_buffers,
)
from fitledger.llm.frames import (
    broadcast_if_fits,
    max_broadcast_join_bytes,
    materialize_join_side,
    saved,
)
from fitledger.operators.ranking import add_row_numbers
from fitledger.session import distribute_package, temporary_folder

STEP_DTYPE = np.dtype([("digest", "V16"), ("tokens", ">u4")])
# Every path begins with this step.
ROOT_STEP = bytes(STEP_DTYPE.itemsize)
STUB_STEP = b"\xff" * STEP_DTYPE["digest"].itemsize + bytes(
    STEP_DTYPE["tokens"].itemsize
)
SEGMENT_TURNS = 16_384
SAMPLES_PER_SHARD = 32
DIGESTS_PER_BATCH = 10_000
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
# Aggregates that a path carries over from the nodes below its stub.
CARRYOVER_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
PARTIAL_NODE_COLUMNS = (
    "shard",
    "skeleton_no",
    "parent_no",
    "conv_id",
    "depth",
    "parent_conv_id",
    "tokens",
    *SUM_COLUMNS,
)


class Trie(NamedTuple):
    """A prefix trie whose nodes are keyed by ``depth`` and the smallest ``conv_id`` passing through them.

    A node represents that conversation's turn at that depth. ``nodes`` also contains ``parent_conv_id``, the turn's
    ``tokens``, and counts of conversations passing through the node (``n_convs``), conversations ending at it
    (``n_ends``), children, and subtree leaves. ``saved_tokens`` is the sum of ``tokens * (n_convs - 1)`` over the subtree.

    ``ends`` lists the conversation ids that end at each node in ``ended``, ascending when rows are ordered by ``part``.
    """

    nodes: DataFrame
    ends: DataFrame


@dataclass(frozen=True)
class ShardBoundaries:
    """Each shard's lower bound (path, id), the skeleton node ids on that path, and the last shard of each node."""

    splitters: list[tuple[bytes, int]]
    nodes: list[np.ndarray]
    last_shard: np.ndarray

    @classmethod
    def of(cls, splitters: Iterable[tuple[bytes, int]]) -> Self:
        splitters = sorted({(ROOT_STEP, -(2**63)), *splitters})
        nodes = [np.zeros(1, np.int64)]
        n_nodes = 1
        for (prev_path, _), (path, _) in pairwise(splitters):
            shared_nodes = nodes[-1][: _common_prefix_length(prev_path, path)]
            n_new = len(path) // STEP_DTYPE.itemsize - len(shared_nodes)
            nodes.append(
                np.append(shared_nodes, n_nodes + np.arange(n_new))
                if n_new
                else nodes[-1]
            )
            n_nodes += n_new
        last_shard = np.zeros(n_nodes, np.int32)
        for shard, path_nodes in enumerate(nodes):
            last_shard[path_nodes] = shard
        return cls(splitters, nodes, last_shard)

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id)) - 1

    def nodes_on(self, path: bytes, shard: int) -> np.ndarray:
        """Return the skeleton node ids on a path. The longest prefix match is always one of its shard's two splitters."""
        bounds = zip(self.splitters[shard : shard + 2], self.nodes[shard : shard + 2])
        return max(
            (
                nodes[: _common_prefix_length(splitter, path)]
                for (splitter, _), nodes in bounds
            ),
            key=len,
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> Trie:
    """Build a trie with one node per distinct prefix of (role, text) turns, under a root at depth 0.

    Ids are integers, and tokens are counted as code points. ``conversations`` may supply additional ids; those without
    turns end at the root. Turns are ordered by ``turn_col``, nulls first, with ties broken by the digest of role and
    text. Duplicate rows count as repeated turns. A null role or text is treated as empty, and texts are never truncated.
    Rows with a null id are dropped and other columns are ignored. If there are no conversations, the trie has no nodes.

    Text is never shuffled. Conversations are shuffled in records of at most ``segment_turns`` turns at 20 bytes per
    turn, so a conversation need not fit in one task. ``segment_turns`` only affects how the work is partitioned.
    """
    if segment_turns < 1:
        raise ValueError("A segment must hold at least one turn.")
    spark = turns.sparkSession
    conv_id = col(id_col).cast("long").alias("id")
    distribute_package(spark)
    role, text = (coalesce(col(name), lit("")) for name in (role_col, text_col))
    step = concat(_digest(length(role), role, text), lpad(F.hex(length(text)), 8, "0"))
    steps = turns.select(
        conv_id, struct(col(turn_col).alias("number"), step.alias("step")).alias("turn")
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )

    with temporary_folder(spark, "trie") as folder:
        steps = saved(steps.filter(isnotnull("id")), folder)
        turn_counts = steps.groupBy("id").agg(count("turn").alias("n_turns"))
        long_ids = materialize_join_side(
            turn_counts.filter(col("n_turns") > segment_turns).select("id"), row_bytes=8
        )
        short_convs = (
            steps.join(long_ids, "id", "anti").groupBy("id").agg(_concat_steps("turn"))
        )
        paths = short_convs.select(
            "id",
            lit(0).cast("long").alias("skipped"),
            _encode_path("steps"),
            *_zero_carryover_columns(),
        )
        if long_ids.isEmpty():
            return _build_trie_from_paths(paths, folder)[0]
        segments = saved(
            _build_segments(steps.join(long_ids, "id", "semi"), segment_turns), folder
        )
        return _build_segmented_trie(paths, segments, segment_turns, folder)


def hash_terminal_ids(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256``, the SHA-256 of the comma-joined ids ending at each node of ``Trie.ends``.

    A digest cannot be computed in parallel, so each node's parts are hashed sequentially.
    """

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, str]]:
        parts = (part for batch in batches for part in zip(*batch.to_pydict().values()))
        for node_key, node_parts in groupby(parts, lambda part: part[:2]):
            digest = hashlib.sha256()
            for part_index, (_, _, joined_ids) in enumerate(node_parts):
                digest.update(b"," * bool(part_index) + joined_ids)
            yield *node_key, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), DIGESTS_PER_BATCH):
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["conv_id", "depth", "ends_sha256"]
            )

    sorted_ends = ends.repartition("conv_id", "depth").sortWithinPartitions(
        "conv_id", "depth", "part"
    )
    serialized_ends = sorted_ends.select(
        "conv_id", "depth", array_join("ended", ",").cast("binary").alias("listed")
    )
    return serialized_ends.mapInArrow(
        iter_digest_batches, "conv_id long, depth long, ends_sha256 string"
    )


def _digest(*parts: Column | str) -> Column:
    return substring(
        sha2(concat_ws(":", *parts), 256), 1, 2 * STEP_DTYPE["digest"].itemsize
    )


def _concat_steps(turn: Column | str) -> Column:
    """Return an aggregate expression that concatenates hex-encoded steps in turn order."""
    return array_join(sort_array(collect_list(turn)).step, "").alias("steps")


def _encode_path(*steps: Column | str) -> Column:
    return unhex(concat_ws("", lit(ROOT_STEP.hex()), *steps)).alias("path")


def _zero_carryover_columns() -> list[Column]:
    return [lit(0).cast("long").alias(name) for name in CARRYOVER_COLUMNS]


def _build_segments(steps: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into segments, each with its ``path`` and turn offset (``skipped``)."""
    numbered = add_row_numbers(
        steps.filter(isnotnull("turn")).select("id", "turn.*"),
        ["id"],
        ["number", "step"],
    )
    turn_offset = (
        (col("row_no") - 1 - (col("row_no") - 1) % segment_turns)
        .cast("long")
        .alias("skipped")
    )
    segments = numbered.groupBy("id", turn_offset).agg(
        _concat_steps(struct("row_no", "step"))
    )

    # A hash chain would be sequential. Hashing each segment with its offset lets the digests be combined in any order.
    window = Window.partitionBy("id").orderBy("skipped")
    digest_halves = (
        conv(substring("digest", start, 15), 16, 10).cast("long") for start in (1, 16)
    )
    prefix_xors = (
        bit_xor(half).over(window.rowsBetween(Window.unboundedPreceding, -1))
        for half in digest_halves
    )
    metadata = segments.select(
        "id", "skipped", _digest("skipped", "steps").alias("digest")
    ).select(
        *("id", "skipped", concat_ws(":", *prefix_xors).alias("earlier")),
        lead(lit(STUB_STEP.hex())).over(window).alias("stub"),
    )
    head_digest = _digest(
        "skipped", "earlier", substring("steps", 1, 2 * STEP_DTYPE.itemsize)
    )
    path_steps = when(col("skipped") > 0, overlay("steps", head_digest, 1)).otherwise(
        col("steps")
    )
    return segments.join(metadata.hint("merge"), ["id", "skipped"]).select(
        "id", "skipped", _encode_path(path_steps, "stub")
    )


def _build_segmented_trie(
    whole: DataFrame, segments: DataFrame, segment_turns: int, folder: str
) -> Trie:
    """Merge segments into one trie in three passes, regardless of the number of segments per conversation.

    The first pass computes each head's aggregates within its own segment and assigns them to its smallest conversation
    id. In the other two, each segment carries over the aggregates assigned to its conversation's later segments, so a
    node counts every descendant head exactly once.
    """
    has_offset = col("skipped") > 0
    is_head = (col("depth") > 0) & ((col("depth") - 1) % segment_turns == 0)
    partial_trie, _ = _build_trie_from_paths(
        segments.filter(has_offset).select("*", *_zero_carryover_columns()),
        folder,
        result_folder=folder,
    )
    head_stats = partial_trie.nodes.filter(is_head).selectExpr(
        "conv_id AS id", "depth - 1 AS skipped", "n_leaves", "saved_tokens"
    )
    desc_window = Window.partitionBy("id").orderBy(desc("skipped"))
    suffix_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        segments.drop("path")
        .join(head_stats.hint("merge"), ["id", "skipped"], "left")
        .select(
            *(
                "id",
                "skipped",
                count("n_leaves")
                .over(desc_window.rowsBetween(-1, -1))
                .alias("n_children"),
            ),
            *(
                zeroifnull(F.sum(name).over(suffix_window)).alias(name)
                for name in ("n_leaves", "saved_tokens")
            ),
        )
    )
    segments = saved(segments.join(carryover.hint("merge"), ["id", "skipped"]), folder)

    upper_trie, upper_links = _build_trie_from_paths(
        whole.unionByName(segments.filter(~has_offset)), folder
    )
    lower_trie, lower_links = _build_trie_from_paths(
        segments.filter(has_offset), folder
    )
    links = upper_links.union(lower_links).hint("merge")
    heads = (
        lower_trie.nodes.filter(is_head)
        .drop("parent_conv_id")
        .join(links, ["conv_id", "depth"])
    )
    non_heads = lower_trie.nodes.filter((col("depth") > 0) & ~is_head)
    return Trie(
        upper_trie.nodes.unionByName(heads).unionByName(non_heads),
        upper_trie.ends.unionByName(lower_trie.ends),
    )


def _build_trie_from_paths(
    paths: DataFrame, folder: str, result_folder: str | None = None
) -> tuple[Trie, DataFrame]:
    """Return the trie of ``paths`` without stubs, and one row per stub and conversation with the stub's depth and parent."""
    paths = saved(paths, folder)
    skeleton = ShardBoundaries.of(_choose_splitters(paths, folder))
    return _merge_partial_nodes(
        saved(_finish_shards(paths, skeleton), result_folder),
        len(skeleton.last_shard),
        result_folder,
    )


def _choose_splitters(paths: DataFrame, folder: str) -> list[tuple[bytes, int]]:
    """Sample (path, id) range boundaries that give each shard roughly the same number of steps.

    Splitters are truncated if their total size exceeds the broadcast limit. This may skew shards but not change results.
    """
    spark = paths.sparkSession
    n_steps = length("path") / STEP_DTYPE.itemsize
    total_steps = paths.agg(F.sum(n_steps)).first()[0] or 0
    steps_per_shard = min(
        total_steps / limits.task_count(spark), limits.rows_per_task(spark)
    )
    steps_per_sample = max(int(steps_per_shard / SAMPLES_PER_SHARD), 1)
    sample = paths.filter(
        pmod(xxhash64("id", "skipped"), lit(steps_per_sample)) < n_steps
    ).select("path", "id")
    splitters = add_row_numbers(sample, [], ["path", "id"]).filter(
        col("row_no") % SAMPLES_PER_SHARD == 0
    )
    ids_by_path = saved(
        splitters.groupBy("path").agg(collect_list("id").alias("ids")), folder
    )
    n_paths, n_bytes = ids_by_path.agg(count("*"), F.sum(length("path"))).first()
    if n_paths and n_bytes > (broadcast_limit := max_broadcast_join_bytes(spark)):
        max_path_bytes = (
            max(broadcast_limit // n_paths // STEP_DTYPE.itemsize, 1)
            * STEP_DTYPE.itemsize
        )
        ids_by_path = ids_by_path.withColumn(
            "path", substring("path", 1, max_path_bytes)
        )
    return [
        (row["path"], conv_id)
        for row in ids_by_path.toArrow().to_pylist()
        for conv_id in row["ids"]
    ]


def _finish_shards(paths: DataFrame, skeleton: ShardBoundaries) -> DataFrame:
    skeleton_bc = paths.sparkSession.sparkContext.broadcast(skeleton)

    @arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array(
            list(
                map(skeleton_bc.value.shard_of, path.to_pylist(), conv_id.to_pylist())
            ),
            pa.int32(),
        )

    def process_shard(shard: pa.Table) -> pa.Table:
        return _build_partial_nodes(
            skeleton_bc.value,
            shard.sort_by([("path", "ascending"), ("id", "ascending")]),
        )

    shards = paths.withColumn("shard", assign_shard("path", "id")).repartitionById(
        len(skeleton.splitters), "shard"
    )
    schema = (
        "".join(f"{name} long, " for name in PARTIAL_NODE_COLUMNS)
        + "ended array<long>, is_stub boolean"
    )
    return shards.groupBy("shard").applyInArrow(process_shard, schema)


def _build_partial_nodes(skeleton: ShardBoundaries, shard: pa.Table) -> pa.Table:
    """Compute partial aggregates for each node in a sorted shard. A skeleton node's partials sum to its totals."""
    shard_id = shard["shard"][0].as_py()
    ids = shard["id"].to_numpy()
    paths = shard["path"].combine_chunks()
    data, offsets = strings_to_buffers(paths)
    steps = data.view(STEP_DTYPE)
    offsets = offsets // STEP_DTYPE.itemsize
    path_index = lengths_to_run_ids(np.diff(offsets))
    depth = np.arange(len(steps)) - offsets[path_index]
    first_step, node_ids = _assign_node_ids(steps, offsets, path_index, depth)
    n_nodes = len(first_step)
    parent = node_ids[first_step - 1]
    n_convs = np.bincount(node_ids)
    min_conv_id = ids[path_index[first_step]]
    tokens = steps["tokens"][first_step].astype(np.int64)
    np.minimum.at(min_conv_id, node_ids, ids[path_index])

    skeleton_no = np.full(n_nodes, -1)
    for boundary_row in (0, len(ids) - 1):
        skeleton_nodes = skeleton.nodes_on(paths[boundary_row].as_py(), shard_id)
        skeleton_no[node_ids[offsets[boundary_row] :][: len(skeleton_nodes)]] = (
            skeleton_nodes
        )
    is_root = first_step == 0
    is_stub = steps[first_step] == np.frombuffer(STUB_STEP, STEP_DTYPE)
    # Count the node itself only in its last shard. If the node has any children, that shard contains at least one.
    is_counted = ~is_stub & (
        (skeleton_no < 0) | (skeleton.last_shard[skeleton_no] == shard_id)
    )
    is_leaf = is_counted & (np.bincount(parent[1:], minlength=n_nodes) == 0)
    n_children = np.bincount(parent[is_counted & ~is_root], minlength=n_nodes)
    subtree_end = np.searchsorted(
        path_index[first_step], path_index[first_step] + n_convs
    )
    terminal_nodes = node_ids[offsets[1:] - 1]
    n_ends = np.bincount(terminal_nodes, minlength=n_nodes)

    def sum_carryover(col_name: str, target_nodes: np.ndarray) -> np.ndarray:
        totals = np.zeros(n_nodes, np.int64)
        np.add.at(totals, target_nodes, shard[col_name].to_numpy())
        return totals

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[subtree_end] - prefix_sums[:-1]

    return pa.table(
        {
            "shard": np.full(n_nodes, shard_id),
            "skeleton_no": pa.array(skeleton_no, mask=skeleton_no < 0),
            "parent_no": pa.array(
                skeleton_no[parent], mask=is_root | (skeleton_no[parent] < 0)
            ),
            "conv_id": min_conv_id,
            "depth": depth[first_step]
            + shard["skipped"].to_numpy()[path_index[first_step]] * ~is_root,
            "parent_conv_id": pa.array(min_conv_id[parent], mask=is_root),
            "tokens": tokens,
            "n_convs": n_convs,
            "n_children": n_children
            + sum_carryover("n_children", parent[terminal_nodes]),
            "n_leaves": sum_subtrees(
                is_leaf + sum_carryover("n_leaves", terminal_nodes)
            ),
            "saved_tokens": sum_subtrees(
                (n_convs - is_counted) * tokens
                + sum_carryover("saved_tokens", terminal_nodes)
            ),
            "n_ends": n_ends,
            "ended": pa.ListArray.from_arrays(
                lengths_to_offsets(n_ends).astype(np.int32), ids
            ),
            "is_stub": is_stub,
        }
    )


def _assign_node_ids(
    steps: np.ndarray, offsets: np.ndarray, path_index: np.ndarray, depth: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each node's first step, in preorder, and the node id of each step."""
    prev_length = np.diff(offsets, prepend=0)[path_index]
    is_mismatch = (depth >= prev_length) | (
        steps != steps[np.arange(len(steps)) - prev_length]
    )
    n_mismatches = lengths_to_offsets(is_mismatch)
    is_new = n_mismatches[1:] > n_mismatches[offsets[path_index]]
    depth_order = np.argsort(depth, kind="stable")
    node_ids = np.empty(len(steps), np.int64)
    # Within each depth, forward-fill the id of the most recent new node.
    node_ids[depth_order] = (is_new.cumsum() - 1)[depth_order[is_new[depth_order]]][
        is_new[depth_order].cumsum() - 1
    ]
    return np.flatnonzero(is_new), node_ids


def _merge_partial_nodes(
    partials: DataFrame, n_skeleton_nodes: int, folder: str | None
) -> tuple[Trie, DataFrame]:
    stubs = partials.filter("is_stub")
    partials = partials.filter("NOT is_stub")
    grouped = partials.filter(isnotnull("skeleton_no")).groupBy(
        "skeleton_no", "parent_no", "depth", "tokens"
    )
    merged = saved(
        grouped.agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        ),
        folder,
    )

    def resolve_conv_ids(df: DataFrame, join_key: str, target_col: str) -> DataFrame:
        lookup = merged.select(
            col("skeleton_no").alias(join_key), col("conv_id").alias("smallest")
        )
        joined = df.join(
            broadcast_if_fits(lookup, 16 * n_skeleton_nodes), join_key, "left"
        )
        return joined.withColumn(target_col, coalesce("smallest", target_col))

    nodes = partials.filter(isnull("skeleton_no")).unionByName(
        merged, allowMissingColumns=True
    )
    nodes = resolve_conv_ids(nodes, "parent_no", "parent_conv_id")
    ends = resolve_conv_ids(
        partials.filter(col("n_ends") > 0), "skeleton_no", "conv_id"
    )
    trie = Trie(
        nodes.select("conv_id", "depth", "parent_conv_id", *SUM_COLUMNS, "tokens"),
        ends.select("conv_id", "depth", col("shard").alias("part"), "ended"),
    )
    stubs = resolve_conv_ids(stubs, "parent_no", "parent_conv_id")
    return trie, stubs.select(
        explode("ended").alias("conv_id"), "depth", "parent_conv_id"
    )


def _common_prefix_length(path: bytes, other: bytes) -> int:
    n_steps = min(len(path), len(other)) // STEP_DTYPE.itemsize
    return int(
        np.append(
            np.frombuffer(path, STEP_DTYPE, n_steps)
            != np.frombuffer(other, STEP_DTYPE, n_steps),
            True,
        ).argmax()
    )
