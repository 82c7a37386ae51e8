"""Training data cached as NumPy blocks for iterative learners.

Learners never collect the rows. Each pass uses ``total`` to aggregate a bounded-size statistic, such as a Gram matrix
or a histogram. Passes run as RDD jobs because query planning would dominate the runtime over hundreds of passes.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from fitledger import limits

# Min and max rows per block: small enough to parallelize small tables, large enough to vectorize well on large ones.
BLOCK_ROWS = (8192, 65_536)
BLOCKS_PER_PARTITION = 64
# Chunk size for aggregations that need to copy their rows.
SLICE_ROWS = 8192
# Approximate fan-in of the tree reduction, so that no task receives a partial result from every partition.
FAN_IN = 16
# Checkpoint interval in state updates. Every update is cached regardless.
CHANGES_PER_CHECKPOINT = 20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Keys, features (one row per key) and targets, with optional per-row learner state in ``state``."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    state: np.ndarray | None = None

    def take(self, rows: np.ndarray) -> Self:
        return type(self)(
            *(None if values is None else values[rows] for values in self)
        )

    def slices(self, n_rows: int = SLICE_ROWS) -> Iterator[Self]:
        return (
            self.take(slice(start, start + n_rows))
            for start in range(0, len(self.ids), n_rows)
        )


# Per-fit views of the same block, keyed by fit index.
FitBlocks = dict[int, Block]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix, with NaN for null elements."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1 if len(vectors) else 0)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def byte_slices(rows: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Return the raw bytes of the rows between consecutive boundaries as a binary Arrow array."""
    offsets = (boundaries * (rows.nbytes // max(len(rows), 1))).astype(np.int32)
    data = np.ascontiguousarray(rows).ravel().view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def hash_keys(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Hash keys with SplitMix64. All randomness derives from these hashes, so it is independent of partitioning."""
    bits = np.asarray(keys).astype(np.uint64)
    for salt in salts:
        salt = (
            np.uint64(salt % 2**64)
            if isinstance(salt, int)
            else np.asarray(salt).astype(np.uint64)
        )
        bits *= GOLDEN_GAMMA
        bits = bits + salt
        bits += np.uint64(1)
        _mix_bits(bits)
        bits ^= bits >> np.uint64(31)
    return bits


def leading_bits(hashes: np.ndarray, salt: int, n_bits: int) -> np.ndarray:
    """Return up to 31 leading bits of ``hash_keys(hashes, salt)``, skipping steps that only affect the lower bits."""
    bits = hashes * GOLDEN_GAMMA
    bits += np.uint64((salt + 1) % 2**64)
    _mix_bits(bits)
    bits >>= np.uint64(64 - n_bits)
    return bits.view(np.int64)


def _mix_bits(bits: np.ndarray) -> None:
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)


def uniform(keys: np.ndarray, *salts: int | np.ndarray) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) for each key."""
    return (hash_keys(keys, *salts) >> np.uint64(11)).view(np.int64) * 2.0**-53


class TrainingSubset(NamedTuple):
    """The rows a model is fitted on: a split's training set, excluding an optional fold's inclusive key range."""

    split_no: int = 0
    fold: tuple[int, int] | None = None

    def masks(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return training and holdout masks for a full block. The holdout is the fold if set, else the test set."""
        in_training = block.state[:, self.split_no]
        if self.fold is None:
            return in_training, ~in_training
        in_fold = (self.fold[0] <= block.ids) & (block.ids <= self.fold[1])
        return in_training & ~in_fold, in_training & in_fold

    def training(self, block: Block) -> Block:
        train_mask = self.masks(block)[0]
        rows = block._replace(state=None)
        return rows if train_mask.all() else rows.take(train_mask)


def total(
    blocks: RDD,
    statistic: Callable[[Any], Any],
    merge: Callable[[Any, Any], Any] = np.add,
) -> Any:
    """Compute ``statistic`` for each block and reduce the results with ``merge`` in a single pass."""
    partials = blocks.map(partial(_run_in_worker, statistic))
    depth = math.ceil(math.log(blocks.getNumPartitions(), FAN_IN))
    return partials.treeReduce(merge, depth) if depth > 1 else partials.reduce(merge)


@cache
def settle_worker() -> None:
    """Exclude the worker's existing objects from garbage collection.

    Python workers run GC after every task, and scanning imported modules would take longer than a short task.
    """
    gc.freeze()


@contextmanager
def kept(blocks: RDD) -> Iterator[RDD]:
    """Cache the blocks within the context and unpersist them on exit."""
    cached = _cache_blocks(blocks)
    try:
        yield cached
    finally:
        cached.unpersist()


def add_each(some: tuple, more: tuple) -> tuple:
    """Add two tuples element-wise. Use as ``merge`` when the statistic is a tuple of sums."""
    return tuple(map(np.add, some, more))


class Blocks:
    """Rows of ``id``, ``x``, ``y`` and ``splits`` grouped into blocks. Assignment depends only on id and row count.

    In a full block, ``state`` indicates for each row and split whether the row is in that split's training set.
    """

    def __init__(self, rows: DataFrame, size: int):
        self.spark = rows.sparkSession
        self.count = math.ceil(size / np.clip(size / 32, *BLOCK_ROWS))
        n_partitions = min(
            self.count,
            max(limits.cores(self.spark), self.count // BLOCKS_PER_PARTITION),
        )
        with_block_ids = rows.withColumn("block", self.number_of("id"))
        grouped = with_block_ids.repartitionById(n_partitions, "block").groupBy("block")
        self._packed = grouped.applyInArrow(_pack_block, "block binary").persist()
        self.whole: RDD[Block] = self._packed.rdd.map(
            lambda row: _unpack_block(row.block)
        )

    def number_of(self, ids: str) -> Column:
        """Return the block index for each id in the ``ids`` column."""
        return pmod(xxhash64(ids), lit(self.count)).cast("int")

    def training(self, subset: TrainingSubset) -> RDD[Block]:
        """Filter each block to the subset's training rows and drop empty blocks."""
        return self.whole.map(subset.training).filter(lambda block: len(block.ids))

    def to_frame(
        self, to_batches: Callable[[Block], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``to_batches`` to every full block."""

        def convert(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            settle_worker()
            for packed in (packed for batch in batches for packed in batch["block"]):
                yield from to_batches(_unpack_block(packed.as_buffer()))

        return self._packed.mapInArrow(convert, schema)

    def release(self) -> None:
        self._packed.unpersist()


class StatefulBlocks:
    """Blocks for multiple fits, cached once, with an updatable ``state`` per row and fit that is cached separately."""

    def __init__(
        self, blocks_by_fit: RDD[list[Block]], initial_states: RDD[list[np.ndarray]]
    ):
        self._fixed = _cache_blocks(blocks_by_fit)
        self._fixed.checkpoint()
        self._states = [
            _cache_blocks(initial_states.map(lambda states: dict(enumerate(states))))
        ]
        self._n_changes = 0
        self.blocks: RDD[FitBlocks] = self._fixed.zip(self._states[-1]).map(
            _with_states
        )

    def update(
        self, fits: Sequence[int], update_fn: Callable[[int, Block], np.ndarray]
    ) -> None:
        """Update the state of the given fits and drop the others. The update is evaluated lazily in the next pass."""
        states = _cache_blocks(
            self.blocks.map(
                lambda blocks: {fit: update_fn(fit, blocks[fit]) for fit in fits}
            )
        )
        self._n_changes += 1
        if self._n_changes % CHANGES_PER_CHECKPOINT == 0:
            states.checkpoint()
        if len(self._states) > 1:
            self._states.pop(0).unpersist()
        self._states.append(states)
        self.blocks = self._fixed.zip(states).map(_with_states)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for cached in (self._fixed, *self._states):
            cached.unpersist()


def _block_dtype(n_rows: int, n_features: int, n_splits: int) -> np.dtype:
    fields = (
        ("ids", "i8", (n_rows,)),
        ("x", "f8", (n_rows, n_features)),
        ("y", "f8", (n_rows,)),
    )
    return np.dtype(
        [("shape", "i8", 3), *fields, ("state", "?", (n_rows, n_splits))], align=True
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    """Serialize rows into a block, sorted by id so the result is independent of input order.

    Each row is copied directly to its sorted position.
    """
    shape = len(rows), len(rows["x"][0]), len(rows["splits"][0])
    packed = np.zeros(1, _block_dtype(*shape))
    packed["shape"], positions = shape, np.argsort(
        np.argsort(rows["id"].to_numpy(), kind="stable")
    )
    for batch in rows.to_batches():
        batch_positions, positions = np.split(positions, [len(batch)])
        columns = (
            batch["id"].to_numpy(),
            to_matrix(batch["x"]),
            batch["y"].to_numpy(),
            to_matrix(batch["splits"]),
        )
        for name, values in zip(Block._fields, columns):
            packed[name][0, batch_positions] = values
    return pa.table({"block": byte_slices(packed, np.arange(2))})


def _unpack_block(content: bytes | pa.Buffer) -> Block:
    """Deserialize a block as zero-copy views of its buffer."""
    packed = np.frombuffer(content, _block_dtype(*np.frombuffer(content, np.int64, 3)))
    return Block(*(packed[name][0] for name in Block._fields))


def _run_in_worker(statistic: Callable[[Any], Any], block: Any) -> Any:
    settle_worker()
    return statistic(block)


def _cache_blocks(blocks: RDD) -> RDD:
    """Persist blocks with unbatched pickling. Batching would make ``zip`` reserialize both sides on every pass."""
    return blocks._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _with_states(zipped: tuple[list[Block], dict[int, np.ndarray]]) -> FitBlocks:
    return {
        fit: zipped[0][fit]._replace(state=state) for fit, state in zipped[1].items()
    }
