import math
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh3_64_intdigest

from fitledger.llm.arrays import distinct, splitmix_hash, stable_argsort
from fitledger.llm.perplexity import score_texts
from fitledger.llm.seating import (
    Ngrams,
    PitmanYor,
    sample_table_counts,
    init_seating,
    seating_totals,
)
from fitledger.llm.tallies import pack, unpack
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_sorted

WORDS = "a b c d e f".split()
END = b" "


def generate_markov_text(seed):
    """Generate Markov chain text in which each word is usually followed by the next one alphabetically."""
    rng, word_ids = random.Random(seed), [0]
    while rng.random() < 0.93:
        word_ids.append(
            (word_ids[-1] + 1) % 6 if rng.random() < 0.8 else int(rng.random() ** 3 * 6)
        )
    return " ".join(WORDS[word_id] for word_id in word_ids)


TRAIN_DOCS = [(n, generate_markov_text(n)) for n in range(40)]
EVAL_DOCS = [
    (100 + n, " ".join(random.Random(n).choices([*WORDS, "new"], k=12)))
    for n in range(20)
]
VOCABULARY = [*map(str.encode, WORDS), b"new", END]


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def bigrams(text):
    return list(zip([END, *tokens(text)], tokens(text)))


def reference_gibbs_sampler(
    texts, query_bigrams, discount=0.75, strength=1.0, sweeps=150
):
    """Return mean bigram probabilities from a Chinese restaurant Gibbs sampler that reseats one customer at a time."""
    rng = random.Random(0)
    customers = [pair for text in texts for pair in bigrams(text)]
    base_prob = 1 / (len({word for _, word in customers}) + 1)
    tables = defaultdict(list)
    n_customers = Counter()
    n_tables = Counter()

    def new_table_weight(context, word):
        return (strength + discount * n_tables[context]) * (
            base_prob if context is None else predict_prob(None, word)
        )

    def predict_prob(context, word):
        discounted_count = sum(tables[context, word]) - discount * len(
            tables[context, word]
        )
        return (discounted_count + new_table_weight(context, word)) / (
            strength + n_customers[context]
        )

    def update_seating(context, word, delta):
        sizes = tables[context, word]
        weights = (
            [*(size - discount for size in sizes), new_table_weight(context, word)]
            if delta > 0
            else list(sizes)
        )
        (table,), prev_n_tables = rng.choices(range(len(weights)), weights), len(sizes)
        sizes.append(0)
        sizes[table] += delta
        sizes[:] = filter(None, sizes)
        n_customers[context] += delta
        n_tables[context] += len(sizes) - prev_n_tables
        if len(sizes) != prev_n_tables and context is not None:
            update_seating(None, word, delta)

    for customer in customers:
        update_seating(*customer, 1)
    mean_probs = Counter()
    for _ in range(sweeps):
        for customer in customers:
            update_seating(*customer, -1)
            update_seating(*customer, 1)
        mean_probs.update(
            {pair: predict_prob(*pair) / sweeps for pair in query_bigrams}
        )
    return mean_probs


def test_integer_packing_round_trips():
    for values in (
        [],
        [0, 0],
        [1, -300, 2**40],
        *([-(2**bits), 2**bits - 1] for bits in range(64)),
    ):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize(
    ("low", "high", "size"),
    [(0, 1, 0), (0, 40, 999), (0, 2**63, 999), (2**63 - 999, 2**63, 999)],
)
def test_argsort_and_distinct_match_numpy_at_full_key_precision(low, high, size):
    keys = np.random.default_rng(0).integers(low, high, size)
    assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))
    assert all(
        map(
            np.array_equal,
            distinct(keys),
            np.unique(keys, return_index=True, return_inverse=True),
        )
    )


@pytest.mark.parametrize("customers", [2, 30, 65, 2000])
@pytest.mark.parametrize("pull", [0.01, 3.0, 400.0])
def test_sampled_table_counts_follow_conditional_distribution(customers, pull):
    log_weights = np.zeros(1)
    for n in range(1, customers):
        log_weights = np.logaddexp(
            np.append(-np.inf, log_weights),
            np.append(log_weights + np.log(n - 0.75 * np.arange(1, n + 1)), -np.inf),
        )
    table_counts = np.arange(1, customers + 1)
    log_weights += table_counts * np.log(pull)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    samples = sample_table_counts(
        np.full(20_000, customers), np.full(20_000, pull), 0.75, np.arange(20_000)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.1, abs=0.12
    )


def sample_unpartitioned(model):
    """Run the model's Gibbs sweeps over all contexts without partitioning and return each bigram's mean probability."""
    train_ids = [
        VOCABULARY.index(token)
        for token in (END, *(token for _, text in TRAIN_DOCS for token in tokens(text)))
    ]
    pairs = list(product(range(len(VOCABULARY)), repeat=2))
    keys = splitmix_hash(np.array(list(map(xxh3_64_intdigest, VOCABULARY)), np.uint64))
    ngrams, ngram_ids = Ngrams.of(keys, np.append(train_ids, pairs), order=2)
    counts = ngrams.count(ngram_ids[1 : len(train_ids)])
    base_prob = 1 / len(VOCABULARY)
    probs = []
    totals = seating_totals(ngrams, init_seating(ngrams, counts))
    for sweep in range(1, model.sweeps + 1):
        totals = seating_totals(
            ngrams, seating := model.reseat(ngrams, counts, totals, base_prob, sweep)
        )
        probs.append(
            model.predict(ngrams, totals, base_prob, seating)[
                ngram_ids[len(train_ids) + 1 :: 2]
            ]
        )
    return dict(
        zip(product(VOCABULARY, repeat=2), np.mean(probs[-model.samples :], axis=0))
    )


def compute_log_probabilities(bigram_probs):
    return [
        sum(math.log10(bigram_probs[pair]) for pair in bigrams(text))
        for _, text in EVAL_DOCS
    ]


def test_predictions_converge_to_reference_gibbs_sampler():
    probs = sample_unpartitioned(PitmanYor(sweeps=1500, samples=1400))
    assert compute_log_probabilities(probs) == pytest.approx(
        compute_log_probabilities(
            reference_gibbs_sampler(dict(TRAIN_DOCS).values(), probs)
        ),
        rel=0.02,
    )
    assert [
        sum(probs[context, word] for word in VOCABULARY) for context in VOCABULARY
    ] == pytest.approx([1] * 8)


def test_distributed_scores_match_unpartitioned_sampler(spark):
    model = PitmanYor(sweeps=3, samples=2)
    docs_df = documents(spark, TRAIN_DOCS + EVAL_DOCS)
    scores_df = score_texts(
        docs_df, col("doc_id") >= 100, model, chunk_bytes=300
    ).filter("held_out")
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        compute_log_probabilities(sample_unpartitioned(model))
    )


def test_trigram_scores_beat_unigram_baseline_and_are_independent_of_partitioning(
    spark,
):
    rows = [
        *TRAIN_DOCS,
        *((n, generate_markov_text(n)) for n in range(100, 130)),
        *EDGE_CASE_ROWS,
    ]
    model = PitmanYor(order=3, sweeps=2, samples=2)
    held_out = col("doc_id").between(100, 903)
    unchunked, chunked = (
        collect_sorted(
            score_texts(
                documents(spark, input_rows),
                held_out,
                model,
                chunk_bytes=size,
                max_fan_out=3,
            ).collect()
        )
        for input_rows, size in ((rows, 2**20), (rows[::-1], 400))
    )
    assert unchunked == chunked

    is_held_out = {
        doc_id: doc_id is not None and 100 <= doc_id <= 903 for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out[doc_id]
        for token in tokens(text)
    )
    n_tokens, expected = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (n_tokens + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out[doc_id],
                len(token_counts),
                np.count_nonzero(token_counts),
                n_tokens,
                base_score,
            )
        )
    assert [row[:6] for row in unchunked] == [
        pytest.approx(row) for row in collect_sorted(expected)
    ]
    base_score, score = np.sum(
        [row[5:7] for row in unchunked if row[1] and row[0] < 130], axis=0
    )
    assert 0.5 * base_score < score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    model = PitmanYor(sweeps=1, samples=1)
    docs_df = documents(spark, [(1, "two words")])
    assert score_texts(docs_df, lit(True), model).collect() == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    ]
    assert score_texts(docs_df.limit(0), lit(False), model).isEmpty()


def test_exact_sampling_supports_large_customer_counts():
    weights = np.ones(1)
    for n in range(1, 100):
        weights = np.append(0, weights) * 2 + np.append(
            weights * (n - 0.75 * np.arange(1, n + 1)), 0
        )
    samples = sample_table_counts(
        np.full(40_000, 100), np.full(40_000, 2.0), 0.75, np.arange(40_000), exact=None
    )
    assert np.bincount(samples, minlength=101)[1:] / 40_000 == pytest.approx(
        weights / weights.sum(), abs=0.008
    )
