"""Toxicity classifier that uses counterfactual logit pairing to reduce identity-term bias (Garg et al., 2019).

The model is a sparse logistic regression over words and their stems. A text's score is the maximum over its passages,
so long texts neither dilute toxic content nor accumulate score from harmless words. In every labelled sentence that
contains an identity term, the term is substituted with others, and any change in the score is penalised.
"""

import re
import warnings
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    log,
    octet_length,
    xxhash64,
)

from fitledger.llm.arrays import (
    Words,
    logistic,
    lengths_to_offsets,
    lengths_to_run_ids,
    lookup_indices,
    run_starts,
    text_slices,
)
from fitledger.llm.frames import broadcast_if_fits, saved
from fitledger.session import distribute_package, temporary_folder

# Single-word identity terms, grouped by category. Terms are only substituted within their group.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "trans",
    ),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "catholic",
        "protestant",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "catholics",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "mexican",
        "indian",
        "chinese",
        "american",
    ),
    ("woman", "man", "girl", "boy", "female", "male", "nonbinary"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
STEM_LENGTHS = range(3, 9)
# Sliding window stride in words. Passages are twice this long and overlap by half.
PASSAGE_STRIDE = 128
SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+|\n")


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier.

    Training uses a random sample of untruncated labelled texts, capped at ``max_rows`` rows and ``max_bytes`` in total.
    A word or stem is selected as a feature if it is at least ``min_lift`` times as frequent in toxic texts and has a
    log-likelihood ratio of at least ``min_evidence`` (about one word in ten thousand reaches the default by chance).
    If ``max_features`` is set and more qualify, the top-ranked features are kept and a warning is issued. ``sparsity``
    is the L1 penalty coefficient, and ``counterfactual_weight`` scales each sentence's mean squared logit difference
    from its counterfactuals.
    """

    max_rows: int = 30_000
    max_bytes: int = 2**28
    max_features: int | None = None
    min_lift: float = 3.0
    min_evidence: float = 7.0
    sparsity: float = 0.3
    counterfactual_weight: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    steps: int = 400


@dataclass(frozen=True)
class ToxicityModel:
    features: pa.Array
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        logits = np.empty(len(texts))
        for chunk in text_slices(texts):
            passages = _Passages.of(texts[chunk], self.features)
            logits[chunk] = passages.worst(passages.scores(self.weights)) + self.bias
        return logistic(logits)

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full text. Null and empty texts get the minimum score."""
        distribute_package(SparkSession.active())

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return toxicity(text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns. Each row is scored on its text alone."""
    return docs.filter(model.score(text_col) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train the classifier on documents whose id has a label (1 for toxic, 0 otherwise).

    Null ids and labels are ignored, and null text is treated as empty. An id with conflicting labels is treated as
    toxic. Examples are deduplicated by text and label, texts are never truncated, and other columns are ignored. If
    there are no toxic examples, or no examples at all, the model gives every text the same low score.
    """
    distribute_package(docs.sparkSession)
    labels = labels.select(
        col(id_col).alias("id"), (col(label_col).cast("int") > 0).alias("toxic")
    ).dropna()
    labels = (
        labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(config.max_rows)
    )
    texts = docs.select(
        col(id_col).alias("id"), coalesce(col(text_col), lit("")).alias("text")
    )
    labelled = texts.join(broadcast_if_fits(labels, 32 * config.max_rows), "id")
    deduplicated = (
        labelled.select("text", "toxic")
        .distinct()
        .withColumn("draw", xxhash64("text", "toxic"))
    )

    with temporary_folder(docs.sparkSession, "toxicity") as temp_dir:
        examples = _limit_training_sample(saved(deduplicated, temp_dir), config)
        features = _select_features(examples, config, temp_dir)
        schema = "draw long, toxic boolean, n_passages long, passages array<long>, features array<long>"
        encoded = examples.mapInArrow(
            partial(_encode_examples, features), schema
        ).toArrow()
        compute_deltas = partial(
            _counterfactual_feature_deltas, features, config.identity_terms
        )
        deltas = examples.mapInArrow(
            compute_deltas, "features array<long>, changes array<long>, share double"
        )
        deltas = (
            deltas.groupBy("features", "changes")
            .agg(F.sum("share").alias("share"))
            .toArrow()
        )
    return ToxicityModel(
        features,
        *_minimise_loss(encoded.sort_by("draw"), deltas, len(features), config),
    )


def _limit_training_sample(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Take examples in ascending ``draw`` order, up to the row and byte limits."""
    sizes = (
        examples.select("draw", octet_length("text").alias("n_bytes"))
        .orderBy("draw")
        .limit(config.max_rows)
    )
    sample_keys, n_bytes = (column.to_numpy() for column in sizes.toArrow().columns)
    selected_keys = sample_keys[n_bytes.cumsum() <= config.max_bytes]
    return (
        examples.filter(col("draw") <= int(selected_keys[-1]))
        if len(selected_keys)
        else examples.limit(0)
    )


@dataclass(frozen=True)
class _Passages:
    """Sparse (passage, feature) index pairs for a batch of texts. Passages are numbered consecutively across texts."""

    per_text: np.ndarray
    passages: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, features: pa.Array) -> "_Passages":
        words = Words.alphanumeric(texts)
        vocab_size = max(len(words.vocabulary), 1)
        word_features = (
            lookup_indices(_word_and_stem_features(words.vocabulary), features)
            .reshape(-1, vocab_size)
            .T
        )
        passage_counts = np.maximum((words.per_text - 1) // PASSAGE_STRIDE, 1)
        word_offsets = lengths_to_offsets(words.per_text)
        passage_offsets = lengths_to_offsets(passage_counts)
        positions = np.flatnonzero((word_features >= 0).any(axis=1)[words.ids])
        text_ids = np.searchsorted(word_offsets, positions, "right") - 1
        stride_ids = (positions - word_offsets[text_ids]) // PASSAGE_STRIDE
        window_ids = passage_offsets[text_ids] + np.clip(
            [stride_ids - 1, stride_ids], 0, passage_counts[text_ids] - 1
        )
        # Deduplicate words within each passage so that repeats count once.
        passage_ids, word_ids = np.divmod(
            np.unique(window_ids * vocab_size + words.ids[positions]), vocab_size
        )
        pair_ids, feature_slots = np.nonzero(word_features[word_ids] >= 0)
        return cls(
            passage_counts,
            passage_ids[pair_ids],
            word_features[word_ids[pair_ids], feature_slots],
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.passages, weights[self.features], self.per_text.sum())

    def worst(self, scores: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(scores, lengths_to_offsets(self.per_text)[:-1])

    def by_text(self, values: np.ndarray) -> pa.Array:
        """Group values aligned with the (passage, feature) pairs into one list per text."""
        return pa.ListArray.from_arrays(
            np.searchsorted(self.passages, lengths_to_offsets(self.per_text)), values
        )


def _word_and_stem_features(words: pa.Array) -> pa.Array:
    """Return all words, then their stems of each length, suffixed with ``*``. Stems of too-short words are null."""
    words = words.cast(pa.string())
    stems = (
        pc.if_else(
            pc.greater_equal(pc.utf8_length(words), n),
            pc.utf8_replace_slice(words, n, 2**31, "*"),
            None,
        )
        for n in STEM_LENGTHS
    )
    return pa.concat_arrays([words, *stems])


def _select_features(
    examples: DataFrame, config: TrainingConfig, temp_dir: str
) -> pa.Array:
    """Select words and stems, ranked by the log-likelihood ratio of their occurrence in toxic versus clean texts."""
    schema = "feature string, toxic long, clean long"
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    word_counts = saved(
        examples.mapInArrow(_count_words, schema).groupBy("feature").agg(*sums),
        temp_dir,
    )
    total_toxic, total_clean = word_counts.agg(*sums).first()
    base_rate = ((total_toxic or 0) + 1) / ((total_toxic or 0) + (total_clean or 0) + 2)
    feature_counts = (
        word_counts.mapInArrow(_expand_to_features, schema)
        .groupBy("feature")
        .agg(*sums)
    )
    toxic, clean = col("toxic"), col("clean")
    llr = toxic * log(toxic / (toxic + clean) / base_rate)
    llr += clean * log(greatest(clean, lit(1)) / (toxic + clean) / (1 - base_rate))
    has_lift = toxic / base_rate >= config.min_lift * clean / (1 - base_rate)
    significant = feature_counts.filter(has_lift & (llr >= config.min_evidence))
    scored = significant.select("feature", llr.alias("ratio")).toArrow()
    features = scored.sort_by([("ratio", "descending"), ("feature", "ascending")])[
        "feature"
    ][: config.max_features]
    if len(features) < len(scored):
        warnings.warn(
            f"max_features keeps {len(features)} of the {len(scored)} features that qualify.",
            stacklevel=3,
        )
    return features.combine_chunks()


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[chunk] for batch in batches for chunk in text_slices(batch["text"]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in toxic and clean texts."""
    for batch in _slice_batches(batches):
        words = Words.alphanumeric(batch["text"])
        vocab_size = len(words.vocabulary)
        pair_keys = np.sort(lengths_to_run_ids(words.per_text) * vocab_size + words.ids)
        text_ids, word_ids = np.divmod(pair_keys[run_starts(pair_keys)], vocab_size)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        counts = (
            np.bincount(word_ids[mask], minlength=vocab_size)
            for mask in (is_toxic, ~is_toxic)
        )
        word_counts = pa.record_batch(
            [words.vocabulary.cast(pa.string()), *counts], ["feature", "toxic", "clean"]
        )
        yield word_counts.filter(np.bincount(word_ids, minlength=vocab_size) > 0)


def _expand_to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repeated = pa.concat_batches([batch] * (1 + len(STEM_LENGTHS)))
        yield repeated.set_column(
            0, "feature", _word_and_stem_features(batch["feature"])
        ).drop_null()


def _encode_examples(
    features: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        pairs = _Passages.of(batch["text"], features)
        local_ids = (
            pairs.passages
            - np.repeat(lengths_to_offsets(pairs.per_text)[:-1], pairs.per_text)[
                pairs.passages
            ]
        )
        columns = (
            batch["draw"],
            batch["toxic"],
            pairs.per_text,
            *map(pairs.by_text, (local_ids, pairs.features)),
        )
        yield pa.record_batch(
            list(columns), ["draw", "toxic", "n_passages", "passages", "features"]
        )


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Return sentence variants with each identity term rotated within its group by one position, two, and so on."""
    term_lookup = {
        term: (group, n) for group in identity_terms for n, term in enumerate(group)
    }
    tokens = re.split(r"([\W_]+)", sentence)
    matches = {
        i: term_lookup[token.lower()]
        for i, token in enumerate(tokens)
        if token.lower() in term_lookup
    }
    variants = []
    for shift in range(
        1, max((len(group) for group, _ in matches.values()), default=0)
    ):
        replacements = {
            i: group[(n + shift) % len(group)] for i, (group, n) in matches.items()
        }
        variants.append(
            "".join(replacements.get(i, token) for i, token in enumerate(tokens))
        )
    return variants


def _counterfactual_feature_deltas(
    features: pa.Array,
    identity_terms: Sequence[Sequence[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each counterfactual's feature count deltas and its weight, ``share`` (1 / its sentence's variant count)."""
    identity_pattern = rf"(?i)(^|\PL)({'|'.join(term for group in identity_terms for term in group)})(\PL|$)"
    schema = pa.schema(
        {
            "features": pa.list_(pa.int64()),
            "changes": pa.list_(pa.int64()),
            "share": pa.float64(),
        }
    )
    for batch in _slice_batches(batches):
        texts = (
            batch["text"]
            .filter(pc.match_substring_regex(batch["text"], identity_pattern))
            .to_pylist()
        )
        sentences = (
            sentence for text in texts for sentence in SENTENCE_END_PATTERN.split(text)
        )
        groups = [
            (s, *variants)
            for s in sentences
            if (variants := generate_counterfactuals(s, identity_terms))
        ]
        pairs = _Passages.of(
            pa.array([s for group in groups for s in group], pa.large_string()),
            features,
        )
        feature_counts, rows = (
            map(Counter, pairs.by_text(pairs.features).to_pylist()),
            [],
        )
        for group in groups:
            original_counts = next(feature_counts)
            for deltas in islice(feature_counts, len(group) - 1):
                deltas.subtract(original_counts)
                if changed := sorted(
                    feature for feature, delta in deltas.items() if delta
                ):
                    rows.append(
                        (
                            changed,
                            [deltas[feature] for feature in changed],
                            1 / (len(group) - 1),
                        )
                    )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def _minimise_loss(
    examples: pa.Table, variants: pa.Table, n_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam on the summed log loss plus L1 and counterfactual penalties."""
    is_toxic = examples["toxic"].to_numpy()
    passage_counts = examples["n_passages"].to_numpy()
    text_ids, local_ids = _entries(examples["passages"])
    pairs = _Passages(
        passage_counts,
        lengths_to_offsets(passage_counts)[text_ids] + local_ids,
        _entries(examples["features"])[1],
    )
    (cf_ids, cf_features), deltas = (
        _entries(variants["features"]),
        _entries(variants["changes"])[1],
    )
    passage_to_text = lengths_to_run_ids(passage_counts)
    cf_weights = variants["share"].to_numpy()

    params = np.append(
        np.zeros(n_features), np.log((is_toxic.sum() + 0.1) / ((~is_toxic).sum() + 0.9))
    )
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, config.steps + 1 if n_features else 0):
        weights = params[:-1]
        scores = pairs.scores(params[:-1])
        max_scores = pairs.worst(scores)
        errors = logistic(max_scores + params[-1]) - is_toxic
        is_max = scores == max_scores[passage_to_text]
        passage_grad = (
            is_max * (errors / np.bincount(passage_to_text, is_max))[passage_to_text]
        )
        cf_gaps = cf_weights * np.bincount(
            cf_ids, deltas * weights[cf_features], len(cf_weights)
        )
        weight_grad = config.sparsity + np.bincount(
            pairs.features, passage_grad[pairs.passages], n_features
        )
        weight_grad += (
            2
            * config.counterfactual_weight
            * np.bincount(cf_features, deltas * cf_gaps[cf_ids], n_features)
        )
        gradient = np.append(weight_grad, errors.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        params -= (
            0.3
            * (1 - step / config.steps)
            * first_moment
            / (np.sqrt(second_moment * (1 - 0.9**step)) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
    return params[:-1], float(params[-1])


def _entries(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into the row index and value of each element."""
    lists = lists.combine_chunks()
    return (
        lengths_to_run_ids(lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )
