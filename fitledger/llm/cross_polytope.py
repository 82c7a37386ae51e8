"""Approximate nearest neighbor search by cosine similarity, using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each unit vector is rotated with random sign flips and fast Hadamard transforms, then hashed to the nearest signed axis.
Every row is assigned one bucket per table, and every query probes its closest buckets. Rows and queries are cogrouped
by *cell*, a range of consecutive buckets, so a vector is shuffled once per cell. Within each cell, candidates are
reranked by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from fitledger.llm.arrays import lengths_to_run_ids, ranges, run_starts
from fitledger.llm.frames import materialize_join_side, saved
from fitledger.session import distribute_package, temporary_folder

PAIR_SCHEMA = "query_id long, id long, score double"
TRANSFORMS_PER_ROTATION = 3
BUCKET_ROWS = 256
# Maximum number of rows, and of queries, from one cell processed per call. A typical cell has half as many rows.
TILE_ROWS = 16_384
MAX_BATCH_ELEMENTS = 2**21
# Rounding in a matrix product varies by position, so candidates this close to the top-k cutoff are also rescored.
DOT_PRODUCT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Cross-polytope LSH with ``tables`` hash tables.

    A bucket combines one signed axis from each polytope. ``axes`` holds the number of axes per polytope.
    """

    dimension: int
    axes: tuple[int, ...]
    tables: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_rows: int, length: int, tables: int, bucket_rows: int
    ) -> "CrossPolytopeHash":
        """Create a hash with one full polytope and enough extra axes to keep bucket sizes near ``bucket_rows``."""
        dimension = 1 << max(length - 1, 1).bit_length()
        bits_per_polytope = dimension.bit_length()
        n_full, extra_bits = divmod(
            max(round(math.log2(max(n_rows / bucket_rows, 1))), bits_per_polytope),
            bits_per_polytope,
        )
        return cls(
            dimension,
            (dimension,) * n_full + ((1 << extra_bits - 1,) if extra_bits else ()),
            tables,
        )

    @property
    def buckets_per_table(self) -> int:
        return math.prod(2 * n for n in self.axes)

    def probe(self, vectors: pa.Array, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` nearest buckets per vector and table, in order, starting with the vector's own."""
        batch_size = max(MAX_BATCH_ELEMENTS // (2 * self.dimension * n_probes), 1)
        buckets = np.empty(
            (len(vectors), self.tables, min(n_probes, self.buckets_per_table)), np.int64
        )
        for start in range(0, len(vectors), batch_size):
            unit_vectors = _normalize_rows(
                _to_scaled_matrix(vectors[start : start + batch_size], self.dimension)
            )
            for table in range(self.tables):
                buckets[start : start + batch_size, table] = self._probe_table(
                    unit_vectors, table, n_probes
                )
        return buckets

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1))
        for polytope, n_axes in enumerate(self.axes):
            rng = np.random.default_rng([self.seed, table, polytope])
            rotated = unit_vectors.T
            for signs in rng.choice(
                [-1.0, 1.0], (TRANSFORMS_PER_ROTATION, self.dimension, 1)
            ):
                rotated = hadamard_transform(signs * rotated)
            projections = np.vstack([rotated[:n_axes], -rotated[:n_axes]]).T
            total_scores = (scores[:, :, None] + projections[:, None]).reshape(
                len(unit_vectors), -1
            )
            top_indices = (
                total_scores.argmax(axis=1)[:, None]
                if n_probes == 1
                else np.argsort(-total_scores, kind="stable")[:, :n_probes]
            )
            prefix_indices, axis = np.divmod(top_indices, 2 * n_axes)
            buckets = np.take_along_axis(buckets, prefix_indices, 1) * 2 * n_axes + axis
            scores = np.take_along_axis(total_scores, top_indices, 1)
        return buckets

    def buckets(self, vector: Column, n_probes: int) -> Column:
        @arrow_udf("array<long>")
        def probe_buckets(vectors: pa.Array) -> pa.Array:
            bucket_ids = self.probe(vectors, n_probes)
            return pa.ListArray.from_arrays(
                np.arange(len(bucket_ids) + 1) * math.prod(bucket_ids.shape[1:]),
                bucket_ids.ravel(),
            )

        return probe_buckets(vector)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column, using d log d additions."""
    dimension, n_columns = columns.shape
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(-1, 2, n_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimension, n_columns) / math.sqrt(dimension)


def nearest_neighbors(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 4,
    target_recall: float = 0.96,
    tuning_queries: int = 256,
    bucket_rows: int = BUCKET_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each query's approximate top ``k`` rows by cosine similarity, excluding rows with its own integer id.

    Returns ``query_id``, a 1-based ``rank``, the row's id and the exact ``score``; ties go to the smaller id. The
    ``probes`` column holds the minimum number of probes per table at which a sample of ``tuning_queries`` queries
    reaches ``target_recall`` against a full scan, and ``sample_recall`` holds the recall achieved.

    Vectors are skipped if they are null, empty or all zeros, contain non-finite values, or have a null id. Shorter
    vectors are zero-padded. Duplicate ids are returned once, with their best score. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    distribute_package(rows.sparkSession)
    # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's top k.
    duplicate_rank = dense_rank().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    )
    rows = _filter_valid_vectors(rows, id_col, vector_col).withColumn(
        "copy_no", duplicate_rank
    )
    with temporary_folder(rows.sparkSession, "vectors") as temp_dir:
        rows = saved(rows.where(col("copy_no") <= k + 1).drop("copy_no"), temp_dir)
        queries = saved(_filter_valid_vectors(queries, id_col, vector_col), temp_dir)
        n_rows, length = rows.agg(count("*"), F.max(size("vector"))).first()
        length = max(length or 1, queries.agg(F.max(size("vector"))).first()[0] or 1)
        lsh = CrossPolytopeHash.sized_for(n_rows, length, tables, bucket_rows)

        sample = queries.orderBy(xxhash64("id"), "id").limit(tuning_queries).toArrow()
        n_probes, recall = _tune_probe_count(lsh, rows, sample, k, target_recall)
        hashed_rows = saved(rows.withColumn("buckets", lsh.buckets(col("vector"), 1)))
        hashed_queries = saved(
            queries.withColumn("buckets", lsh.buckets(col("vector"), n_probes))
        )
    neighbors = _select_top_k(
        _find_candidates(
            hashed_queries, hashed_rows, lsh.dimension, k, tile_rows, bucket_rows
        ),
        k,
    )
    tuning_cols = lit(n_probes).alias("probes"), lit(recall).alias("sample_recall")
    return neighbors.select(
        "query_id", "rank", col("id").alias(id_col), "score", *tuning_cols
    )


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    best_scores = pairs.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return best_scores.withColumn("rank", rank).where(col("rank") <= k)


def _tune_probe_count(
    lsh: CrossPolytopeHash,
    rows: DataFrame,
    sample: pa.Table,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum probe count that reaches ``target_recall`` on the sample, and the recall achieved."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank(lsh.dimension, k, sample, pa.table(batch)).to_batches()

    true_pairs = _select_top_k(rows.mapInArrow(scan, PAIR_SCHEMA), k).select(
        "query_id", "id"
    )
    ground_truth = (
        rows.join(materialize_join_side(true_pairs, row_bytes=16), "id")
        .dropDuplicates(["query_id", "id"])
        .toArrow()
    )
    if not len(ground_truth):
        return 1, 1.0
    neighbor_buckets = lsh.probe(ground_truth["vector"].combine_chunks(), 1)
    query_indices = pc.index_in(
        ground_truth["query_id"], sample["id"].combine_chunks()
    ).to_numpy()
    recalls, n_probes = [0.0], 4
    while recalls[-1] < min(target_recall, 1):
        n_probes *= 2
        hits = (
            lsh.probe(sample["vector"].combine_chunks(), n_probes)[query_indices]
            == neighbor_buckets
        ).any(axis=1)
        recalls = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
    probe_index = int(np.searchsorted(recalls, min(target_recall, 1)))
    return probe_index + 1, float(recalls[probe_index])


def _find_candidates(
    queries: DataFrame,
    rows: DataFrame,
    dimension: int,
    k: int,
    tile_rows: int,
    bucket_rows: int,
) -> DataFrame:
    """Find each query's top rows in every cell it probes. Cells skewed on either side are salted into a grid of tiles."""

    def bucket_to_cell(bucket: Column) -> Column:
        return floor(bucket / max(tile_rows // (2 * bucket_rows), 1))

    def explode_cells(df: DataFrame, side: str) -> DataFrame:
        df = df.withColumn(
            "cell", explode(array_distinct(transform("buckets", bucket_to_cell)))
        )
        cell_buckets = F.filter(
            "buckets", lambda bucket: bucket_to_cell(bucket) == col("cell")
        )
        return df.withColumns({"buckets": cell_buckets, "side": lit(side)})

    sides = {
        side: explode_cells(df, side)
        for side, df in (("query_part", queries), ("row_part", rows))
    }
    salt_counts = (
        greatest(ceil(count_if(col("side") == side) / tile_rows), lit(1)).alias(side)
        for side in sides
    )
    grid_sizes = (
        DataFrame.union(*(df.drop("vector") for df in sides.values()))
        .groupBy("cell")
        .agg(*salt_counts)
    )
    grid_sizes = materialize_join_side(
        grid_sizes.where(greatest(*sides) > 1), row_bytes=24
    )

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        df = sides[side].join(grid_sizes, "cell", "left").fillna(1, [side, other_side])
        df = df.withColumn(side, pmod(xxhash64("id"), col(side)))
        return df.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        ).groupBy("cell", *sides)

    cogrouped = group_by_tile("query_part", "row_part").cogroup(
        group_by_tile("row_part", "query_part")
    )
    return cogrouped.applyInArrow(partial(_search_cell, dimension, k), PAIR_SCHEMA)


def _search_cell(dimension: int, k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Return each query's top ``k`` rows from the buckets it probes."""
    results = [_rerank(dimension, k, queries[:0], rows)]
    if not len(queries) or not len(rows):
        return results[0]
    queries_by_bucket = _index_by_bucket(queries)
    rows_by_bucket = _index_by_bucket(rows)
    for bucket in queries_by_bucket.keys() & rows_by_bucket.keys():
        query_indices, candidates = queries_by_bucket[bucket], rows.take(
            rows_by_bucket[bucket]
        )
        batches = np.array_split(
            query_indices,
            len(query_indices) * len(candidates) // MAX_BATCH_ELEMENTS + 1,
        )
        results += [
            _rerank(dimension, k, queries.take(batch), candidates) for batch in batches
        ]
    pairs = (
        pa.concat_tables(results)
        .to_pandas()
        .sort_values(["score", "id"], ascending=[False, True])
    )
    top_k = pairs.drop_duplicates(["query_id", "id"]).groupby("query_id").head(k)
    return pa.Table.from_pandas(top_k, preserve_index=False)


def _index_by_bucket(table: pa.Table) -> dict[int, np.ndarray]:
    """Build an inverted index from bucket to row indices."""
    bucket_lists = table["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    row_indices = lengths_to_run_ids(bucket_lists.value_lengths().to_numpy())
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    return dict(
        zip(buckets[order[starts]].tolist(), np.split(row_indices[order], starts[1:]))
    )


def _rerank(dimension: int, k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """Compute exact cosine similarity for each query's top ``k`` rows, including ties within rounding tolerance."""
    if not len(queries) or not len(rows):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    query_ids = queries["id"].to_numpy()
    row_ids = rows["id"].to_numpy()
    query_vectors, row_vectors = (
        _to_scaled_matrix(table["vector"].combine_chunks(), dimension)
        for table in (queries, rows)
    )
    cosines = _normalize_rows(query_vectors) @ _normalize_rows(row_vectors).T
    cosines[query_ids[:, None] == row_ids] = -np.inf
    n_candidates = min(k + len(row_ids) - len(np.unique(row_ids)), len(row_ids))
    thresholds = (
        np.partition(cosines, -n_candidates, axis=1)[:, [-n_candidates]]
        - DOT_PRODUCT_TOLERANCE
    )
    query_indices, row_indices = np.nonzero(
        (cosines >= thresholds) & np.isfinite(cosines)
    )
    batches = np.array_split(
        np.arange(len(query_indices)),
        len(query_indices) * dimension // MAX_BATCH_ELEMENTS + 1,
    )
    dot_products = np.concatenate(
        [
            (query_vectors[query_indices[batch]] * row_vectors[row_indices[batch]]).sum(
                axis=1
            )
            for batch in batches
        ]
    )
    scores = dot_products / (
        np.linalg.norm(query_vectors, axis=1)[query_indices]
        * np.linalg.norm(row_vectors, axis=1)[row_indices]
    )
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "id": row_ids[row_indices],
            "score": scores,
        }
    )


def _to_scaled_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert vectors to a zero-padded matrix of doubles, scaled losslessly so squaring cannot overflow or underflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    matrix[lengths_to_run_ids(lengths), ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
