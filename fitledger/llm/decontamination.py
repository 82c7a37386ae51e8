"""Detect benchmark contamination in documents using only built-in Spark SQL functions.

A window is a sequence of a document's word shingles with the same length as a benchmark item. Each window and item gets
several independent SimHash fingerprints, with shingles weighted by inverse document frequency (IDF) across the items.
For each fingerprint, multi-index hashing over its blocks (Norouzi et al., 2012) finds every item within a small Hamming
radius of a window. Candidates are then verified by the exact cosine similarity of their weighted shingles. A single
fingerprint would require a radius wide enough to include a third of all items.

There is a window for every position and item length, but most share too few shingles with the whole benchmark to reach
the similarity threshold for any item. These are pruned before fingerprinting, which does not affect the results.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from fitledger import limits
from fitledger.llm.frames import (
    broadcast_if_fits,
    max_broadcast_join_bytes,
    constant,
    materialize_join_side,
    row_key,
    saved,
)
from fitledger.session import temporary_folder

FINGERPRINT_BITS = 64
# Weights are quantized to integers so that sums do not depend on summation order.
WEIGHT_STEPS = 16
ROUNDING_TOLERANCE = 1e-9
# For a window exactly at the similarity threshold: the minimum probability that a given fingerprint is within the
# radius, and the maximum probability that none is.
MIN_HIT_PROBABILITY = 0.3
MAX_MISS_PROBABILITY = 1e-4
# Bit offsets into a shingle's hash that determine which Bloom filter bits it sets.
BLOOM_SHIFTS = (46, 52, 58)


def _hit_probability(cosine: float, radius: int) -> float:
    """Return the probability that two fingerprints are within ``radius`` if each bit differs with p = angle / pi."""
    flip_prob = math.acos(cosine) / math.pi
    return sum(
        math.comb(FINGERPRINT_BITS, n)
        * flip_prob**n
        * (1 - flip_prob) ** (FINGERPRINT_BITS - n)
        for n in range(min(radius, FINGERPRINT_BITS) + 1)
    )


@dataclass(frozen=True)
class MatchRule:
    """Match criteria: cosine similarity of at least ``min_similarity`` and at least one fingerprint within ``radius``.

    By default, ``radius`` and the number of ``fingerprints`` are derived from ``min_similarity``,
    ``MIN_HIT_PROBABILITY`` and ``MAX_MISS_PROBABILITY``. A threshold of 0.8 gives an 11-bit radius and 25 fingerprints,
    and about one in a million unrelated pairs reaches verification. ``blocks`` only affects performance: fewer blocks
    mean a larger index and fewer collisions. By default, the index flips at most two bits per block.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    blocks: int | None = None
    fingerprints: int | None = None

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or (self.radius or 0) < 0
        ):
            raise ValueError(f"{self} is out of range.")
        if self.radius is None:
            valid_radii = (
                radius
                for radius in range(FINGERPRINT_BITS + 1)
                if _hit_probability(self.min_similarity, radius) >= MIN_HIT_PROBABILITY
            )
            object.__setattr__(self, "radius", next(valid_radii))
        if self.blocks is None:
            object.__setattr__(self, "blocks", max(self.radius // 3 + 1, 2))
        if self.fingerprints is None:
            miss_prob = max(
                1 - _hit_probability(self.min_similarity, self.radius),
                MAX_MISS_PROBABILITY,
            )
            object.__setattr__(
                self,
                "fingerprints",
                math.ceil(math.log(MAX_MISS_PROBABILITY, miss_prob)),
            )
        if self.fingerprints < 1 or not 1 < self.blocks <= FINGERPRINT_BITS:
            raise ValueError(f"{self} is out of range.")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) that it contains.

    Each row describes the most similar window, with ties going to the earliest: its 0-based ``first_word``, the item's
    ``n_words``, the minimum Hamming ``distance`` between fingerprints and the ``similarity``. Matching ignores case and
    punctuation.

    Texts are searched in full, and a text shorter than an item is treated as a single window. Documents and items that
    are null or shorter than one shingle never match. Duplicate rows count once, null ids are reported as null and other
    columns are ignored. The result is empty if either input is empty.
    """
    matches = _find_matches(docs, benchmark, id_col, text_col, rule)
    return matches.select(
        col("key.id").alias(id_col),
        "item_id",
        "first_word",
        "n_words",
        "distance",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: MatchRule = MatchRule(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns and duplicates among the rest."""
    contaminated_keys = materialize_join_side(
        _find_matches(docs, benchmark, id_col, text_col, rule).select("key").distinct(),
        row_bytes=32,
    )
    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    return keyed_docs.join(contaminated_keys, "key", "anti").select("row.*")


class _BenchmarkIndex:
    """An index of the benchmark items' weighted shingles. Each table is broadcast only if its measured size allows."""

    def __init__(self, benchmark: DataFrame, rule: MatchRule, temp_dir: str) -> None:
        self.rule = rule
        items = benchmark.select(
            "item_id", _extract_words("text").alias("words")
        ).distinct()
        items = items.withColumns(
            {"item": xxhash64("words"), "size": _n_shingles(rule)}
        ).filter(col("size") > 0)
        self.names = items.select("item", "item_id")
        positions = items.dropDuplicates(["item"]).withColumn(
            "at", explode(sequence(lit(0), col("size") - 1))
        )
        counts = positions.groupBy(
            "item", "size", _shingle_hash(col("at"), rule).alias("shingle")
        ).count()
        self._counts = saved(counts, temp_dir)
        self._n_items, self._n_terms = self._counts.agg(
            count_distinct("item"), count("*")
        ).first()
        self._holders = saved(
            self._counts.groupBy("shingle").agg(count("*").alias("holders")), temp_dir
        )
        self._terms = self.weigh(self._counts)
        squared_weight = col("weight") ** 2
        # A window sharing fewer shingles cannot reach the similarity threshold, even if they have the highest weights.
        min_overlap = ceil(
            rule.min_similarity**2 * F.sum(squared_weight) / F.max(squared_weight)
            - ROUNDING_TOLERANCE
        ).cast("int")
        agg_exprs = F.sum(squared_weight).alias("item_square"), greatest(
            min_overlap, lit(1)
        ).alias("needed")
        self._items = saved(
            self._terms.groupBy("item", "size").agg(*agg_exprs), temp_dir
        )

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Add the TF-IDF ``weight`` of each ``shingle``: its ``count`` times its IDF across the benchmark items."""
        idf = log((self._n_items + 1) / (coalesce("holders", lit(0)) + 1)) + 1
        joined = counts.join(
            broadcast_if_fits(self._holders, 16 * self._n_terms), "shingle", "left"
        )
        return joined.withColumn(
            "weight", col("count") * F.round(WEIGHT_STEPS * idf).cast("long")
        )

    def sieve(self, rows: DataFrame) -> DataFrame:
        """Drop most rows whose ``shingle`` is not in the benchmark, using a Bloom filter sized to fit in a broadcast.

        This avoids shuffling the corpus even when the benchmark tables require a shuffle join.
        """
        word_index = pmod(
            "shingle", lit(max(max_broadcast_join_bytes(rows.sparkSession) // 16, 1))
        )
        bitmask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
                for shift in BLOOM_SHIFTS
            )
        )
        bloom_filter = self._holders.groupBy(word_index.alias("word")).agg(
            bit_or(bitmask).alias("set_bits")
        )
        might_contain = (word_index == col("word")) & (
            bitmask.bitwiseAND(bitwise_not("set_bits")) == 0
        )
        return rows.join(broadcast(bloom_filter), might_contain).select(*rows.columns)

    def shingles(self) -> DataFrame:
        """Return each distinct ``shingle`` and item ``size``, with the minimum shingle overlap ``needed`` to match."""
        grouped = self._counts.join(
            self._items.select("item", "needed"), "item"
        ).groupBy("shingle", "size")
        return broadcast_if_fits(
            grouped.agg(F.min("needed").alias("needed")), 24 * self._n_terms
        )

    def vectors(self) -> DataFrame:
        terms = self._terms.select(
            "item", "shingle", col("weight").alias("item_weight")
        )
        return broadcast_if_fits(terms, 24 * self._n_terms)

    def index(self) -> DataFrame:
        """Index each item fingerprint under every variant of its blocks with at most ``radius // blocks`` bits flipped.

        A fingerprint that differs by more bits in every block is necessarily outside the radius.
        """
        max_flips = self.rule.radius // self.rule.blocks
        variants = [
            {"block": block, "flipped": sum(1 << bit for bit in bits)}
            for block, (_, width) in enumerate(_block_bounds(self.rule))
            for n_flipped in range(max_flips + 1)
            for bits in combinations(range(width), n_flipped)
        ]
        fingerprints = _compute_simhashes(
            self._terms, ["item", "size"], self.rule
        ).join(self._items, ["item", "size"])
        fingerprints = fingerprints.repartition(
            limits.task_count(fingerprints.sparkSession), "item", "fingerprint_no"
        )
        entries = fingerprints.select(
            "*", inline(constant(variants, "array<struct<block: int, flipped: long>>"))
        )
        block_value = get(_block_values(self.rule), col("block")).bitwiseXOR(
            col("flipped")
        )
        entries = entries.select(
            _bucket_key(block_value),
            "item",
            "item_square",
            col("fingerprint").alias("target"),
        )
        n_bytes = 32 * self._n_items * self.rule.fingerprints * len(variants)
        # Spark's size estimate does not account for the number of entries each item explodes into.
        return entries.hint(
            "broadcast"
            if n_bytes <= max_broadcast_join_bytes(entries.sparkSession)
            else "merge"
        )


def _find_matches(
    docs: DataFrame, items: DataFrame, id_col: str, text_col: str, rule: MatchRule
) -> DataFrame:
    docs = docs.select(
        row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    with temporary_folder(docs.sparkSession, "decontamination") as temp_dir:
        benchmark = _BenchmarkIndex(items, rule, temp_dir)
        spans = saved(_find_candidate_spans(docs, benchmark), temp_dir)
        # Deduplicate spans so that one shared by many documents is searched only once.
        unique_spans = saved(
            spans.select("stretch", "size", "shingles").dropDuplicates(["stretch"]),
            temp_dir,
        )
        verified = _verify(
            _find_candidate_pairs(unique_spans, benchmark), unique_spans, benchmark
        )
        matches = spans.drop("shingles").join(
            materialize_join_side(verified, row_bytes=40), "stretch"
        )
        matches = matches.withColumn("first_word", col("start") + col("offset"))
        best_match = F.min(
            struct(-col("similarity"), "first_word", "distance", "similarity")
        ).alias("best")
        matches = matches.groupBy(
            "key", "item", (col("size") + rule.shingle_words - 1).alias("n_words")
        ).agg(best_match)
        return saved(
            matches.join(benchmark.names, "item").select(
                "key", "item_id", "n_words", "best.*"
            )
        )


def _find_candidate_spans(docs: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Find spans of ``shingles``, beginning at ``start``, that cover every window of a given ``size`` that could match."""
    rule = benchmark.rule
    size = col("size")
    tile = col("tile")
    tokenized = docs.select("key", _extract_words("text").alias("words"))
    positions = tokenized.withColumn(
        "at", explode(sequence(lit(0), greatest(_n_shingles(rule) - 1, lit(0))))
    )
    doc_shingles = positions.select(
        "key", "at", _shingle_hash(col("at"), rule).alias("shingle")
    )
    doc_shingles = benchmark.sieve(doc_shingles).join(benchmark.shingles(), "shingle")

    # A tile covers ``size`` consecutive window starts, so a shingle falls in windows of its own tile and the previous one.
    shingle_tile = floor(col("at") / size).cast("int")
    tiled = doc_shingles.withColumn(
        "tile", explode(sequence(greatest(shingle_tile - 1, lit(0)), shingle_tile))
    )
    tiles = tiled.groupBy("key", "size", "tile").agg(
        (count("*") >= F.min("needed")).alias("enough"),
        greatest(tile * size, F.min("at") + F.min("needed") - size).alias("start"),
        least(tile * size + size - 1, F.max("at") - F.min("needed") + 1).alias(
            "last_start"
        ),
    )
    tiles = tiles.filter(col("enough") & (col("start") <= col("last_start")))
    tiles_per_doc = tiles.groupBy("key").agg(
        collect_list(struct("size", "start", "last_start")).alias("tiles")
    )

    candidates = docs.join(
        materialize_join_side(tiles_per_doc, row_bytes=32 * (F.size("tiles") + 1)),
        "key",
    )
    candidates = candidates.withColumn("words", _extract_words("text")).select(
        "key", "words", inline("tiles")
    )
    candidates = candidates.filter(
        col("start") <= greatest(_n_shingles(rule) - size, lit(0))
    )
    span_positions = sequence(
        "start", least(col("last_start") + size, _n_shingles(rule)) - 1
    )
    shingles = transform(
        span_positions, lambda position: _shingle_hash(position, rule)
    ).alias("shingles")
    return candidates.select("key", "size", "start", shingles).withColumn(
        "stretch", xxhash64("size", "shingles")
    )


def _find_candidate_pairs(spans: DataFrame, benchmark: _BenchmarkIndex) -> DataFrame:
    """Pair each window (``stretch``, ``offset``) with the items that have a fingerprint within the Hamming radius."""
    size, position = col("size"), col("at")
    last_offset = greatest(F.size("shingles") - size, lit(0)).alias("last_offset")
    repartitioned = spans.repartition(limits.task_count(spans.sparkSession), "stretch")
    terms = repartitioned.select(
        "stretch", "size", last_offset, posexplode("shingles").alias("at", "shingle")
    )
    offsets = sequence(
        greatest(position - size + 1, lit(0)), least(position, "last_offset")
    )
    terms = benchmark.weigh(terms.withColumn("count", lit(1))).withColumn(
        "offset", explode(offsets)
    )
    windows = _compute_simhashes(terms, ["stretch", "size", "offset"], benchmark.rule)

    probes = windows.select(
        "*", posexplode(_block_values(benchmark.rule)).alias("block", "value")
    )
    probes = probes.select(
        _bucket_key(col("value")), "stretch", "offset", "fingerprint"
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("target")))
    candidates = probes.join(benchmark.index(), "bucket").filter(
        distance <= benchmark.rule.radius
    )
    return candidates.groupBy("stretch", "offset", "item", "item_square").agg(
        F.min(distance).alias("distance")
    )


def _verify(
    candidates: DataFrame, spans: DataFrame, benchmark: _BenchmarkIndex
) -> DataFrame:
    """Return the best candidate window per span and item, if its exact cosine similarity meets the threshold."""
    pair_cols = ["stretch", "offset", "item", "item_square", "distance"]
    window = F.slice("shingles", col("offset") + 1, col("size"))
    shingles = candidates.join(spans, "stretch").select(
        *pair_cols, explode(window).alias("shingle")
    )
    terms = benchmark.weigh(shingles.groupBy(*pair_cols, "shingle").count())
    terms = terms.join(benchmark.vectors(), ["item", "shingle"], "left")
    cosine = F.sum(col("weight") * col("item_weight")) / sqrt(
        F.sum(col("weight") ** 2) * col("item_square")
    )
    scored = terms.groupBy(*pair_cols).agg(cosine.alias("similarity"))
    scored = scored.filter(
        col("similarity") >= benchmark.rule.min_similarity - ROUNDING_TOLERANCE
    )
    best_match = F.min(
        struct(-col("similarity"), "offset", "distance", "similarity")
    ).alias("best")
    best_windows = scored.groupBy("stretch", "item").agg(best_match)
    return best_windows.select(
        "stretch", "item", "best.offset", "best.distance", "best.similarity"
    )


def _extract_words(text_col: str) -> Column:
    # Case-fold the German sharp s to "ss", since its uppercase form is "SS".
    casefolded = replace(lower(text_col), lit("ß"), lit("ss"))
    return regexp_extract_all(
        coalesce(casefolded, lit("")), lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )


def _n_shingles(rule: MatchRule) -> Column:
    return F.size("words") - rule.shingle_words + 1


def _shingle_hash(position: Column, rule: MatchRule) -> Column:
    return xxhash64(
        *(get("words", position + offset) for offset in range(rule.shingle_words))
    )


def _compute_simhashes(terms: DataFrame, by: list[str], rule: MatchRule) -> DataFrame:
    """Compute each group's SimHash fingerprints, setting each bit by a weighted majority vote of the shingle hashes."""
    replicated = terms.withColumn(
        "fingerprint_no", explode(sequence(lit(1), lit(rule.fingerprints)))
    )
    hashed = replicated.withColumn("hash", xxhash64("shingle", "fingerprint_no"))
    half_bits = FINGERPRINT_BITS // 2
    # Each 64-bit sum packs the votes for two fingerprint bits, one in each half.
    packed_sums = [
        f"sum(weight * (shiftright(hash, {n}) & {2**half_bits + 1}))"
        for n in range(half_bits)
    ]
    votes = [
        *(f"({packed} & {2**half_bits - 1})" for packed in packed_sums),
        *(f"shiftright({packed}, {half_bits})" for packed in packed_sums),
    ]
    bits = (
        f"shiftleft(if(2 * {vote} > sum(weight), 1L, 0L), {n})"
        for n, vote in enumerate(votes)
    )
    return hashed.groupBy(*by, "fingerprint_no").agg(
        expr(" | ".join(bits)).alias("fingerprint")
    )


def _bucket_key(value: Column) -> Column:
    return xxhash64("size", "fingerprint_no", "block", value).alias("bucket")


def _block_bounds(rule: MatchRule) -> list[tuple[int, int]]:
    """Return the start bit and width of each fingerprint block."""
    boundaries = [
        FINGERPRINT_BITS * block // rule.blocks for block in range(rule.blocks + 1)
    ]
    return [(start, end - start) for start, end in zip(boundaries, boundaries[1:])]


def _block_values(rule: MatchRule) -> Column:
    return array(
        *(
            shiftright("fingerprint", start).bitwiseAND(2**width - 1)
            for start, width in _block_bounds(rule)
        )
    )
