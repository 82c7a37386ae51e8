"""Near-duplicate detection with SimHash, using bit slicing to compare 64 fingerprints at a time.

Two fingerprints within the Hamming radius match under at least one of a few bit masks (Manku et al., 2007), so Spark
assigns each distinct fingerprint to one bucket per mask and splits skewed buckets into tiles. Each task stores its
fingerprints as bit planes, counts differing bits with carry-save adders, and prunes a block of 64 once all of them
exceed the radius. It emits one edge per fingerprint instead of all pairs, and the connected components form the groups.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fitledger.llm.arrays import bounded_slices, ranges, run_starts
from fitledger.llm.components import connected_components
from fitledger.llm.frames import materialize_join_side, row_key, saved
from fitledger.session import distribute_package

BITS = LANES = 64
SHINGLE_SEED = 42
TILE_ROWS = 4096
# Number of fingerprint-to-block comparisons held in memory, and number of bit planes processed between pruning passes.
BLOCKS_AT_ONCE = 16_384
PLANES_PER_CHECK = 8


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the id, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints that differ in at most ``radius`` bits are linked, and each connected component is labeled with its
    smallest id. ``tile_rows`` only affects how the work is partitioned. Texts are not truncated. Null, empty and blank
    texts have fingerprint 0 and are linked as usual. Duplicate rows are kept. Null ids are never used as labels, so
    ``component_id`` is null only if no member has an id. Other columns are ignored, and empty input returns no rows.
    """
    members = _with_representatives(
        docs, id_col, text_col, shingle_words, radius, tile_rows
    )
    return members.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, and any duplicates of it are dropped. Null ids sort last.
    """
    members = _with_representatives(
        docs, id_col, text_col, shingle_words, radius, TILE_ROWS
    )
    key_counts = members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    dup_keys = materialize_join_side(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count"),
        row_bytes=40,
    )
    rows = docs.select(row_key(id_col, text_col).alias("key"), struct("*").alias("row"))
    unique_rows = rows.join(dup_keys, "key", "anti")
    tied_keys = dup_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_rows.select("row.*")
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        rows.join(tied_keys, "key", "semi")
        .withColumn("copy_no", row_number)
        .filter(col("copy_no") == 1)
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _with_representatives(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    radius: int,
    tile_rows: int,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its component's representative as ``first``."""
    distribute_package(docs.sparkSession)
    members = saved(
        docs.select(
            row_key(id_col, text_col).alias("key"),
            _fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(col("key.id").isNull().alias("nameless"), "key")
    fingerprints = saved(
        members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        hamming_links(fingerprints.select("fingerprint"), radius, tile_rows)
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    representatives = saved(
        roots.join(fingerprints, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("linked"))
    )
    labels = fingerprints.join(
        roots.join(representatives, "root"), "fingerprint", "left"
    )
    labels = labels.select(
        "fingerprint", coalesce("linked", "first")["key"].alias("first")
    )
    return members.join(saved(labels), "fingerprint")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in more than half of the shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = _unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return int(
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little").view("<i8")[0]
    )


def _fingerprint(text_col: str, shingle_words: int) -> Column:
    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash_udf(col(text_col).cast("binary"))


def hamming_links(
    fingerprints: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints, with the same connectivity as all pairs within the radius."""
    if not 0 <= radius < BITS // 2:
        raise ValueError(f"The radius must be between 0 and {BITS // 2 - 1}.")
    distribute_package(fingerprints.sparkSession)
    masks = key_masks(radius, fingerprints.count() / tile_rows)
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask))) for mask in masks
    ]
    bucketed = fingerprints.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )

    # Handle skew by splitting oversized buckets into segments and comparing each pair of segments in its own tile.
    sizes = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_rows).alias("segments")
    )
    bucketed = bucketed.join(
        materialize_join_side(sizes.filter(col("segments") > 1), row_bytes=16),
        "bucket",
        "left",
    )
    segment = pmod(xxhash64("fingerprint"), col("segments"))
    other_segments = explode_outer(
        array_remove(sequence(lit(0), col("segments") - 1), segment)
    )
    tile = xxhash64("bucket", least(segment, "partner"), greatest(segment, "partner"))
    tiles = bucketed.withColumn("partner", other_segments).select(
        tile.alias("tile"), "fingerprint"
    )
    tiles = tiles.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return tiles.mapInArrow(partial(_find_tile_links, radius), "a long, b long")


def key_masks(radius: int, n_buckets: float) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under at least one.

    The bits are split round-robin into bands, of which at most ``radius`` can differ. More bands give longer keys but
    more masks, so this uses the fewest bands that allow at least ``4 * n_buckets`` distinct keys.
    """
    key_bits = math.log2(max(4 * n_buckets, 1))
    valid_band_counts = (
        n for n in range(radius + 1, BITS) if BITS * (n - radius) / n >= key_bits
    )
    n_bands = next(valid_band_counts, BITS)
    bands = [
        sum(1 << bit for bit in range(offset, BITS, n_bands))
        for offset in range(n_bands)
    ]
    masks = [sum(subset) for subset in combinations(bands, n_bands - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_tile_links(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles, fingerprints in _rebatch_by_tile(batches):
        labels = np.arange(len(tiles))
        for left, right in find_near_pairs(
            fingerprints, np.searchsorted(tiles, tiles, "right"), radius
        ):
            labels = _union_components(labels, left, right)
        non_roots = np.flatnonzero(labels != np.arange(len(tiles)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[labels[non_roots]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into arrays of tile ids and fingerprints, splitting only at tile boundaries."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [run_starts(rows[0]).max(initial=0)])
        yield complete
    yield pending


def find_near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``i < j < ends[i]`` whose fingerprints are within the radius, in bounded-size batches."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")
    rows = np.flatnonzero(np.arange(len(ends)) + 1 < ends)
    first_blocks = (rows + 1) // LANES
    n_blocks = (ends[rows] - 1) // LANES - first_blocks + 1
    for chunk in bounded_slices(n_blocks, BLOCKS_AT_ONCE):
        probes = np.repeat(rows[chunk], n_blocks[chunk])
        blocks = ranges(first_blocks[chunk], n_blocks[chunk])
        lanes = _low_lane_masks(ends[probes] - blocks * LANES) & ~_low_lane_masks(
            probes + 1 - blocks * LANES
        )
        matches, lanes = _filter_lanes_within_radius(
            planes, fingerprints[probes], blocks, lanes, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lanes))
        yield probes[matches[match_idx]], blocks[matches[match_idx]] * LANES + lane_idx


def _filter_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the given lanes of its block. Return the indices and lane masks of matching probes."""
    # Counter word k holds bit k of 64 distances. Counters are biased to overflow when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), -(bias >> bit & 1)).view(np.uint64) for bit in range(width)
    ]
    idx = np.arange(len(probes))
    for first_plane in range(0, BITS, PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + PLANES_PER_CHECK, 2):
            diff0, diff1 = (
                planes[bit][blocks] ^ (-(probes >> bit & 1)).view(np.uint64)
                for bit in (plane, plane + 1)
            )
            half_sum = diff0 ^ diff1
            counters[0], carry = counters[0] ^ half_sum, (diff0 & diff1) | (
                counters[0] & half_sum
            )
            for bit in range(1, width):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        idx, probes, blocks, lanes, *counters = (
            values[active] for values in (idx, probes, blocks, lanes, *counters)
        )
    return idx, lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _low_lane_masks(limits: np.ndarray) -> np.ndarray:
    return np.array([2**n - 1 for n in range(LANES + 1)], np.uint64)[
        np.clip(limits, 0, LANES)
    ]


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair with vectorized union-find, labeling both nodes with the smallest index in their component."""
    while len(left):
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels
