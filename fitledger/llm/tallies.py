"""Count aggregation by 63-bit key, shuffled as compressed arrays instead of one row per key.

A key takes about six bytes and a small count less than one, compared with about forty bytes for a row. Each sender
pre-aggregates its counts and the key range is split into equal shards, so a hot key costs only one entry per block.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fitledger.llm.arrays import (
    distinct,
    lengths_to_offsets,
    run_starts,
    splitmix_hash,
    stable_argsort,
)
from fitledger.llm.frames import saved

BLOCK_SCHEMA = "group long, role string, sender long, arrays array<binary>"
_ARROW_TYPES = (pa.int64(), pa.string(), pa.int64(), pa.list_(pa.binary()))


class Block(NamedTuple):
    """A row of packed arrays. ``group`` is the key for the next shuffle: either a shard id or a sender id."""

    group: int
    role: str
    sender: int
    arrays: list[bytes]


BlocksByRole = dict[str, list[Block]]


def pack(values: np.ndarray) -> bytes:
    """Compress integers with zigzag encoding, byte shuffling and zstd. Unused high-order bytes are omitted."""
    values = values.astype(np.int64, copy=False).ravel()
    zigzag = ((values << 1) ^ (values >> 63)).view("<u8")
    width = max((int(zigzag.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = np.ascontiguousarray(zigzag.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    itemsize = next(size for size in (1, 2, 4, 8) if size >= len(planes))
    padded = np.zeros((planes.shape[1], itemsize), np.uint8)
    for byte_idx, plane in enumerate(planes):
        padded[:, byte_idx] = plane
    zigzag = padded.view(f"<u{itemsize}").ravel()
    return (
        ((zigzag >> 1) ^ -(zigzag & 1))
        .view(f"i{itemsize}")
        .astype(np.int64, copy=False)
    )


def blocks_to_table(blocks: Iterable[Block]) -> pa.Table:
    columns = list(zip(*blocks)) or [[]] * len(Block._fields)
    return pa.table(
        [pa.array(column, dtype) for column, dtype in zip(columns, _ARROW_TYPES)],
        Block._fields,
    )


def filter_by_role(blocks: DataFrame, *roles: str) -> DataFrame:
    return blocks.filter(col("role").isin(*roles))


def flat_map_blocks(
    work: Callable[[Block], Iterable[Block]], blocks: DataFrame
) -> DataFrame:
    """Apply ``work`` to each block and flatten the results, without a shuffle."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from blocks_to_table(
                    work(Block(*(column[row].as_py() for column in batch.columns)))
                ).to_batches()

    return blocks.mapInArrow(apply, BLOCK_SCHEMA)


def apply_by_group(
    work: Callable[[int, BlocksByRole], pa.Table],
    *blocks: DataFrame,
    schema: StructType | str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``work`` to each group, passing its blocks keyed by role and sorted by sender."""

    def apply(table: pa.Table) -> pa.Table:
        by_role = defaultdict(list)
        for block in sorted(
            map(Block, *(column.to_pylist() for column in table.columns))
        ):
            by_role[block.role].append(block)
        return work(table["group"][0].as_py(), by_role)

    return reduce(DataFrame.union, blocks).groupBy("group").applyInArrow(apply, schema)


@dataclass(frozen=True)
class Route:
    """A multi-hop shuffle plan from the senders to ``fan_out ** hops`` shards.

    In an all-to-all shuffle, the number of blocks would grow quadratically with the input. Instead, each hop resolves
    one base-``fan_out`` digit of a key's shard id, and each relay merges the blocks it receives from different senders.
    """

    fan_out: int
    hops: int

    @classmethod
    def for_senders(cls, n_senders: int, max_fan_out: int) -> "Route":
        """Plan the fewest hops to at least ``n_senders`` shards, so that no group holds more data than a sender."""
        if max_fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")
        hops = next(hops for hops in count(1) if max_fan_out**hops >= n_senders)
        return cls(max(math.ceil(n_senders ** (1 / hops)), 1), hops)

    def scatter(
        self, role: str, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int = 0
    ) -> Iterator[Block]:
        """Partition distinct keys and their columns of ``counts`` into one block per next-hop destination."""
        order = stable_argsort(keys)
        stride = self.fan_out ** (self.hops - 1 - hop)
        keys = keys[order]
        counts = counts.take(order, axis=1)
        n_shards = self.fan_out**self.hops
        source = sender if hop else int(splitmix_hash(np.array([sender]))[0]) % n_shards
        prefixes = (keys >> 1) // ((2**62 // n_shards + 1) * stride)
        starts = run_starts(prefixes).tolist()
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            destination = (
                source
                + (
                    int(prefixes[start]) % self.fan_out
                    - source // stride % self.fan_out
                )
                * stride
            )
            yield Block(
                destination,
                role,
                sender,
                _pack_entries(keys[start:end], counts[:, start:end]),
            )

    def send(
        self, scattered: DataFrame, checkpoint_dir: str | None = None
    ) -> "Delivery":
        """Shuffle scattered blocks of one role to their shards, saving relay inputs under ``checkpoint_dir``."""
        relay_inputs = []
        for hop in range(1, self.hops):
            relay_inputs.append(saved(scattered, checkpoint_dir))
            scattered = apply_by_group(partial(self._relay, hop), relay_inputs[-1])
        return Delivery(scattered, relay_inputs)

    def _relay(self, hop: int, relay_id: int, blocks: BlocksByRole) -> pa.Table:
        ((role, received),) = blocks.items()
        merged = _MergedCounts(received)
        return blocks_to_table(
            self.scatter(role, relay_id, merged.keys, merged.totals, hop)
        )


class Delivery(NamedTuple):
    """The result of a shuffle: the blocks delivered to the shards, and the input to each relay stage."""

    arrived: DataFrame
    relayed: list[DataFrame]

    def return_answers(self, responses: DataFrame) -> DataFrame:
        """Route the shards' responses back to the original senders."""
        for relay_input in reversed(self.relayed):
            responses = apply_by_group(_relay_responses, relay_input, responses)
        return responses


def gather_responses(responses: list[Block], keys: np.ndarray) -> np.ndarray:
    """Combine all responses to one ``Route.scatter`` call, with one column per key in the original key order."""
    sorted_values = np.hstack(
        [
            unpack(data).reshape(-1, int.from_bytes(n_keys))
            for *_, (n_keys, data) in responses
        ]
    )
    inverse_order = np.empty_like(keys)
    inverse_order[stable_argsort(keys)] = np.arange(len(keys))
    return sorted_values.take(inverse_order, axis=1)


def add_up(
    shard: int, blocks: BlocksByRole, total_as: tuple[str, int] | None = None
) -> pa.Table:
    """Sum the ``part`` and ``fixed`` blocks of a shard by key.

    Each ``part`` block gets an ``answer`` block with the totals of its keys, plus a final flag row that is 1 for
    exactly one sender per key. If ``total_as`` is given, all totals are also emitted under that ``(role, sender)``.
    """
    merged = _MergedCounts(blocks["part"] + blocks["fixed"])
    total_blocks = (
        [Block(shard, *total_as, _pack_entries(merged.keys, merged.totals))]
        if total_as
        else []
    )
    return blocks_to_table(
        [
            *total_blocks,
            *merged.answers(np.vstack([merged.totals, np.ones_like(merged.keys)])),
        ]
    )


def look_up(_: int, blocks: BlocksByRole, n_versions: int, n_counts: int) -> pa.Table:
    """Look up the keys of each ``request`` in a shard's ``total`` blocks, whose ``sender`` is a zero-based version.

    Missing keys have a count of 0. Each version is delta-encoded against the previous one for much better compression.
    """
    versions = {block.sender: _unpack_entries(block) for block in blocks["total"]}
    responses = []
    for request in blocks["request"]:
        lookup_keys = np.cumsum(unpack(request.arrays[0]))
        counts = np.zeros((n_versions, n_counts, len(lookup_keys)), np.int64)
        for version, (keys, totals) in versions.items():
            key_idx = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
            counts[version] = totals.take(key_idx, axis=1) * (
                keys[key_idx] == lookup_keys
            )
        responses.append(_build_response(request, np.diff(counts, axis=0, prepend=0)))
    return blocks_to_table(responses)


class _MergedCounts:
    """Counts aggregated across blocks: the distinct ``keys`` and their summed ``totals``."""

    def __init__(self, blocks: list[Block]) -> None:
        keys, counts = zip(*map(_unpack_entries, blocks))
        self.keys, self._firsts, self._places = distinct(np.concatenate(keys))
        sums = [np.bincount(self._places, row) for row in np.hstack(counts)]
        self.totals = np.array(sums, np.int64).reshape(-1, len(self.keys))
        self._blocks = blocks
        self._bounds = lengths_to_offsets(list(map(len, keys)))

    def answers(self, values: np.ndarray) -> Iterator[Block]:
        """Yield each sender's columns of ``values``. For ``part`` blocks, only a key's first sender gets the last row."""
        for block, start, end in zip(self._blocks, self._bounds, self._bounds[1:]):
            if block.role != "fixed":
                columns = values.take(key_idx := self._places[start:end], axis=1)
                if block.role == "part":
                    columns[-1] *= self._firsts[key_idx] == np.arange(start, end)
                yield _build_response(block, columns)


def _relay_responses(_: int, blocks: BlocksByRole) -> pa.Table:
    merged = _MergedCounts(blocks["part"] + blocks["request"])
    return blocks_to_table(
        merged.answers(gather_responses(blocks["answer"], merged.keys))
    )


def _build_response(request: Block, values: np.ndarray) -> Block:
    return Block(
        request.sender,
        "answer",
        request.group,
        [values.shape[-1].to_bytes(4), pack(values)],
    )


def _pack_entries(sorted_keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [pack(np.diff(sorted_keys, prepend=0)), pack(counts)]


def _unpack_entries(block: Block) -> tuple[np.ndarray, np.ndarray]:
    key_deltas, counts = map(unpack, block.arrays)
    return np.cumsum(key_deltas), counts.reshape(-1, len(key_deltas))
