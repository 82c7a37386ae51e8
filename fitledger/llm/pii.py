"""Detect and redact PII by generating candidate spans, scoring them with boosted trees and applying thresholds.

The trees are compiled to SQL, so the corpus is scanned in a single pass of built-in expressions, without a shuffle.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    get,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fitledger import limits
from fitledger.llm.boosted_trees import BoostedTrees
from fitledger.llm.frames import constant, let, running
from fitledger.llm.pii_candidates import KINDS, find_candidates, features, kind_order

CALIBRATION_MODULUS = 4
THRESHOLD_GRID = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class PiiModel:
    trees: BoostedTrees
    thresholds: Mapping[str, float]


def fit_pii_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 40,
    depth: int = 5,
    false_negative_cost: float = 2.0,
) -> PiiModel:
    """Train on up to ``max_examples`` rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a ground-truth span. A quarter of the texts are held out to calibrate
    probabilities and select the lowest-cost threshold per kind, where a false negative costs ``false_negative_cost``
    times as much as a false positive. Null texts and spans are treated as empty. With no training candidates, the
    model detects only ``certain`` spans.
    """
    sample = (
        examples.select("text", "spans")
        .orderBy(xxhash64("text"), "text")
        .limit(max_examples)
    )
    sample = sample.repartition(limits.cores(examples.sparkSession))
    candidates_df = sample.withColumn(
        "found", explode(find_candidates(col("text")))
    ).filter(~col("found.certain"))
    candidate = col("found")
    fields = ("kind", "start", "end")
    is_match = exists(
        "spans",
        lambda span: reduce(
            operator.and_, (span[name] == candidate[name] for name in fields)
        ),
    )
    labeled_df = candidates_df.select(
        features(candidate).alias("features"),
        coalesce(is_match, lit(False)).alias("right"),
        candidate["kind"].alias("kind"),
        (pmod(F.hash("text"), lit(CALIBRATION_MODULUS)) == 0).alias("unseen"),
    )
    rows = sorted(labeled_df.groupBy(*labeled_df.columns).count().collect())
    if not rows:
        return PiiModel(BoostedTrees(()), dict.fromkeys(KINDS, 1.0))
    x, y, kinds, is_held_out, counts = map(np.array, zip(*rows))
    trees = BoostedTrees.fit(
        x[~is_held_out], y[~is_held_out], counts[~is_held_out], n_trees, depth
    )
    if is_held_out.any():
        trees = trees.calibrated(x[is_held_out], y[is_held_out], counts[is_held_out])
    misclassified = (trees.probabilities(x) >= THRESHOLD_GRID[:, None]) != y
    error_costs = counts * is_held_out * np.where(y, false_negative_cost, 1)
    # Break cost ties by distance to the Bayes-optimal threshold for perfectly calibrated probabilities.
    tie_breaker = np.abs(THRESHOLD_GRID - 1 / (1 + false_negative_cost))
    best_indices = {
        kind: np.lexsort(
            (tie_breaker, misclassified @ (error_costs * (kinds == kind)))
        )[0]
        for kind in KINDS
    }
    return PiiModel(
        trees,
        {kind: float(THRESHOLD_GRID[index]) for kind, index in best_indices.items()},
    )


def find_pii(
    docs: DataFrame, model: PiiModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and PII ``spans``, sorted by start offset and then by kind in ``KINDS`` order.

    Each span has ``start`` and exclusive ``end`` offsets in code points, ``kind``, ``certain`` and ``probability``.
    Spans that pass strict format validation are ``certain`` and always included, even if they overlap. Other spans are
    included if their probability meets the threshold for their kind and no other span contains them.

    Texts are not truncated, and null or empty texts have no spans. There is one output row per input row regardless of
    id, so empty input returns no rows. Other columns are ignored.
    """
    return _with_spans(docs, model, text_col, col(id_col)).select(
        col("row").alias(id_col), "spans"
    )


def redact(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Replace each ``find_pii`` span with a label for its kind, such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and labeled with the kind of the first. Null text stays null, long texts and duplicate
    rows are redacted normally, and empty input returns no rows.
    """
    spans_df = _with_spans(docs, model, text_col, struct("*"))
    text = col("row")[text_col]
    redacted = let(
        col("spans"),
        lambda spans: when(size(spans) > 0, _replace_spans(text, spans)).otherwise(
            text
        ),
    )
    return spans_df.select(
        col("row").withField(text_col, redacted).alias("row")
    ).select("row.*")


def _with_spans(
    docs: DataFrame, model: PiiModel, text_col: str, row: Column
) -> DataFrame:
    candidates_df = docs.select(
        row.alias("row"),
        find_candidates(coalesce(col(text_col), lit(""))).alias("found"),
    )
    candidates_df = candidates_df.withColumn(
        "features",
        transform(
            "found", lambda candidate: when(~candidate["certain"], features(candidate))
        ),
    )
    probabilities = expr(
        f"transform(features, x -> if(x is null, 1D, {model.trees.sql('x')}))"
    )
    thresholds = constant(model.thresholds, "map<string, double>")

    def build_span(candidate: Column, probability: Column) -> Column:
        fields = (
            candidate[name].alias(name) for name in ("start", "end", "kind", "certain")
        )
        return struct(*fields, probability.alias("probability"))

    scored = zip_with("found", probabilities, build_span)
    accepted = F.filter(
        scored,
        lambda span: span["certain"]
        | (span["probability"] >= thresholds[span["kind"]]),
    )
    widest_first = _sort_spans(
        accepted,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
        ],
    )
    spans = _sort_spans(
        let(widest_first, _drop_covered_spans),
        lambda span: [span["start"], kind_order(span["kind"])],
    )
    return candidates_df.select("row", spans.alias("spans"))


def _sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    return sort_array(
        transform(spans, lambda span: struct(*key(span), span.alias("span")))
    )["span"]


def _running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return running(array_prepend(spans["end"], 0), greatest)


def _drop_covered_spans(spans: Column) -> Column:
    return let(
        _running_max_ends(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > get(max_ends, i))
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    # Slice a character array because it has constant-time indexing, unlike a UTF-8 string.
    def redact_chars(chars: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            gap_length = coalesce(span["start"], size(chars)) - prev_end
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                gap_length >= 0,
                concat_ws("", F.slice(chars, prev_end + 1, gap_length), label),
            )

        return concat_ws("", zip_with(spans, _running_max_ends(spans), build_segment))

    return let(split(text, ""), redact_chars)
