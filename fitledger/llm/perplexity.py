"""Score a corpus with a hierarchical Pitman-Yor language model trained on the same corpus.

The model is as large as the corpus, so it stays distributed across the cluster:

1. Texts are encoded in chunks of about a million words.
2. N-gram counts are aggregated by key across chunks, which also assigns each n-gram an owner chunk.
3. In every Gibbs sweep, owners resample the Chinese restaurant process seating of their repeated n-grams, and the
   totals per context and parent n-gram are recomputed. A singleton n-gram always has one table and is aggregated once.
4. Each chunk looks up the totals from the final sweeps and averages the predicted probabilities of its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from fitledger.llm import tallies
from fitledger.llm.arrays import (
    Words,
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    splitmix_hash,
    text_slices,
)
from fitledger.llm.frames import saved
from fitledger.llm.seating import (
    N_TOTALS,
    Ngrams,
    PitmanYor,
    init_seating,
    seating_totals,
)
from fitledger.llm.tallies import (
    Block,
    BlocksByRole,
    Route,
    blocks_to_table,
    apply_by_group,
    gather_responses,
    pack,
    unpack,
    filter_by_role,
)
from fitledger.session import distribute_package, temporary_folder

CHUNK_BYTES = 6 * 2**20
MAX_FAN_OUT = 256
SCORE_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
# Words never contain whitespace, so a space is a safe text boundary token.
END = b" "


def score_texts(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Train on all rows that are not ``held_out``, then score every row.

    Tokenization lowercases A-Z, splits on ASCII whitespace and appends an end token. Each output row has the id,
    ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``train_tokens`` (training corpus size), ``score``
    (log10 probability) and ``perplexity``. ``base_score`` is the score of a unigram baseline with add-one smoothing.
    All out-of-vocabulary words are treated as the same word. Words and n-grams are identified by 63-bit hashes.

    Texts are not truncated, and null text is treated as empty (only the end token). Rows with null or duplicate ids are
    processed normally, and a null ``held_out`` means false. Without training rows, all scores are 0. Other columns are
    ignored, and empty input returns no rows. ``chunk_bytes`` and ``max_fan_out`` only affect how work is partitioned.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    input_df = docs.select(
        col(id_col).alias("id"), is_held_out, col(text_col).alias("text")
    )
    chunks = saved(
        input_df.mapInArrow(partial(_encode_chunks, chunk_bytes), tallies.BLOCK_SCHEMA)
    )
    route = Route.for_senders(chunks.count(), max_fan_out)
    with temporary_folder(spark, "seatings") as temp_dir:
        count_shuffle = route.send(
            tallies.flat_map_blocks(partial(_count, model, route), chunks), temp_dir
        )
        counts = count_shuffle.return_answers(
            apply_by_group(tallies.add_up, count_shuffle.arrived)
        )
        counts = saved(counts.withColumn("role", lit("counts")))
        corpus, totals = _run_gibbs_sampler(model, route, chunks, counts, temp_dir)

    requests = route.send(
        tallies.flat_map_blocks(partial(_request_totals, model, route), chunks)
    )
    look_up_totals = partial(
        tallies.look_up, n_versions=model.samples + 1, n_counts=N_TOTALS
    )
    responses = requests.return_answers(
        apply_by_group(look_up_totals, requests.arrived, totals)
    )
    schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL(SCORE_SCHEMA)]
    ).toNullable()
    scores = apply_by_group(
        partial(_score, model, corpus, to_arrow_schema(schema)),
        chunks,
        counts,
        responses,
        schema=schema,
    )
    scores = scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    return scores.withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class _CorpusStats:
    """Total and distinct token counts of the training data."""

    tokens: int = 0
    distinct: int = 0

    @property
    def uniform(self) -> float:
        return 1 / (self.distinct + 1)


def _run_gibbs_sampler(
    model: PitmanYor, route: Route, chunks: DataFrame, counts: DataFrame, temp_dir: str
) -> tuple[_CorpusStats, DataFrame]:
    """Run the Gibbs sampler. Return corpus stats and the totals for the sampled sweeps and the sweep preceding them."""
    initial_state = saved(
        apply_by_group(partial(_init_chunk_seating, model, route), chunks, counts),
        temp_dir,
        by="role",
    )

    def aggregate_fixed_totals(role: str) -> DataFrame:
        shuffle = route.send(
            filter_by_role(initial_state, role).withColumn("role", lit("fixed")),
            temp_dir,
        )
        return apply_by_group(
            partial(tallies.add_up, total_as=("fixed", 0)), shuffle.arrived
        )

    stats_row = aggregate_fixed_totals("corpus").first()
    fixed_totals = saved(aggregate_fixed_totals("fixed"), temp_dir)
    corpus = (
        _CorpusStats(*unpack(stats_row.arrays[1]).tolist())
        if stats_row
        else _CorpusStats()
    )
    partial_totals = filter_by_role(initial_state, "part")
    history = filter_by_role(initial_state, "total")
    for sweep in range(model.sweeps + 1):
        version, shuffle = sweep - model.sweeps + model.samples, route.send(
            partial_totals, temp_dir
        )
        aggregate_totals = partial(
            tallies.add_up, total_as=("total", version) if version >= 0 else None
        )
        aggregated = saved(
            apply_by_group(aggregate_totals, shuffle.arrived, fixed_totals),
            temp_dir,
            by="role",
        )
        history = history.union(filter_by_role(aggregated, "total"))
        responses = shuffle.return_answers(filter_by_role(aggregated, "answer"))
        partial_totals = apply_by_group(
            partial(_resample_chunk_seating, model, corpus, route, sweep + 1),
            filter_by_role(initial_state, "menu"),
            responses,
        )
    return corpus, saved(history)


class _Chunk:
    """A batch of encoded texts. In ``tokens``, each text is left-padded with end tokens to form its initial context."""

    def __init__(self, block: Block, order: int) -> None:
        self.texts = pa.ipc.open_stream(block.arrays[0]).read_next_batch()
        self.word_keys, word_ids, n_words = map(unpack, block.arrays[1:])
        starts = lengths_to_offsets(n_words + order) + order - 1
        self.tokens = np.full(starts[-1] - order + 1, len(self.word_keys) - 1)
        self.tokens[ranges(starts[:-1], n_words)] = word_ids
        self.n_tokens = n_words + 1
        self.positions = ranges(starts[:-1], self.n_tokens)

    def ngrams(self, order: int) -> tuple[Ngrams, np.ndarray]:
        """Return the n-grams and the index of the longest n-gram ending at each non-padding token."""
        ngrams, longest_ids = Ngrams.of(self.word_keys, self.tokens, order)
        return ngrams, longest_ids[self.positions]


def _encode_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], chunk_bytes)
    )
    for chunk_no, rows in zip(count(TaskContext.get().partitionId() << 32), slices):
        words = Words.between_blanks(pc.ascii_lower(rows["text"]))
        vocabulary = [
            *words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            END,
        ]
        word_keys = splitmix_hash(
            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)
        )
        metadata = rows.drop_columns("text")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, metadata.schema) as stream:
            stream.write(metadata)
        arrays = [
            sink.getvalue().to_pybytes(),
            *map(pack, (word_keys, words.ids, words.per_text)),
        ]
        yield from blocks_to_table(
            [Block(chunk_no, "chunk", chunk_no, arrays)]
        ).to_batches()


def _count(model: PitmanYor, route: Route, block: Block) -> Iterator[Block]:
    chunk = _Chunk(block, model.order)
    ngrams, longest_ids = chunk.ngrams(model.order)
    train_mask = np.repeat(
        ~chunk.texts["held_out"].to_numpy(zero_copy_only=False), chunk.n_tokens
    )
    return route.scatter(
        "part", block.group, ngrams.keys, ngrams.count(longest_ids[train_mask])[None]
    )


def _init_chunk_seating(
    model: PitmanYor, route: Route, chunk_no: int, blocks: BlocksByRole
) -> pa.Table:
    """Initialize each n-gram the chunk owns with one table, and store the repeated n-grams in a ``menu`` block."""
    ngrams, _ = _Chunk(blocks["chunk"][0], model.order).ngrams(model.order)
    counts, is_owner = gather_responses(blocks["counts"], ngrams.keys)
    owned_counts = counts * is_owner
    unigram_counts = owned_counts[ngrams.levels[0]]
    fixed_totals = seating_totals(
        ngrams, init_seating(ngrams, owned_counts * (owned_counts == 1))
    )
    nonzero_mask = fixed_totals.any(axis=0)
    active_ngrams, selection = ngrams.around(owned_counts > 1)
    repeated_counts = (owned_counts * (owned_counts > 1))[selection]
    active_arrays = (
        active_ngrams.keys,
        active_ngrams.parents,
        active_ngrams.contexts,
        active_ngrams.bounds,
        repeated_counts,
    )
    return blocks_to_table(
        [
            *route.scatter(
                "corpus",
                chunk_no,
                ngrams.keys[:1],
                np.array([[unigram_counts.sum()], [np.count_nonzero(unigram_counts)]]),
            ),
            *route.scatter(
                "fixed",
                chunk_no,
                ngrams.inner_keys[nonzero_mask],
                fixed_totals[:, nonzero_mask],
            ),
            *route.scatter(
                "part",
                chunk_no,
                active_ngrams.inner_keys,
                seating_totals(
                    active_ngrams, init_seating(active_ngrams, repeated_counts)
                ),
            ),
            Block(chunk_no, "menu", chunk_no, list(map(pack, active_arrays))),
        ]
    )


def _resample_chunk_seating(
    model: PitmanYor,
    corpus: _CorpusStats,
    route: Route,
    sweep: int,
    chunk_no: int,
    blocks: BlocksByRole,
) -> pa.Table:
    *arrays, counts = map(unpack, blocks["menu"][0].arrays)
    active_ngrams = Ngrams(*arrays)
    prev_totals = gather_responses(blocks["answer"], active_ngrams.inner_keys)[
        :N_TOTALS
    ]
    totals = seating_totals(
        active_ngrams,
        model.reseat(active_ngrams, counts, prev_totals, corpus.uniform, sweep),
    )
    return blocks_to_table(
        route.scatter("part", chunk_no, active_ngrams.inner_keys, totals)
    )


def _request_totals(model: PitmanYor, route: Route, block: Block) -> Iterator[Block]:
    lower_order_ngrams, _ = _Chunk(block, model.order).ngrams(model.order - 1)
    return route.scatter(
        "request",
        block.group,
        lower_order_ngrams.keys,
        np.empty((0, len(lower_order_ngrams.keys))),
    )


def _score(
    model: PitmanYor,
    corpus: _CorpusStats,
    schema: pa.Schema,
    _: int,
    blocks: BlocksByRole,
) -> pa.Table:
    chunk = _Chunk(blocks["chunk"][0], model.order)
    ngrams, longest_ids = chunk.ngrams(model.order)
    counts = gather_responses(blocks["counts"], ngrams.keys)[0]
    word_counts = counts[ngrams.levels[0]][chunk.tokens[chunk.positions]]

    # The seating of highest-order n-grams is not stored. Resampling reproduces their owner chunks' results exactly.
    counts[: len(ngrams.inner_keys)] = 0
    history = gather_responses(blocks["answer"], ngrams.inner_keys).reshape(
        model.samples + 1, N_TOTALS, -1
    )
    np.cumsum(history, axis=0, out=history)
    probabilities = np.zeros(len(counts))
    for sweep, prev_totals, totals in zip(
        count(model.sweeps - model.samples + 1), history, history[1:]
    ):
        seating = model.reseat(ngrams, counts, prev_totals, corpus.uniform, sweep)
        probabilities += (
            model.predict(ngrams, totals, corpus.uniform, seating) / model.samples
        )

    sum_per_text = partial(np.bincount, lengths_to_run_ids(chunk.n_tokens))
    scores = [
        chunk.n_tokens,
        sum_per_text(word_counts > 0).astype(np.int64),
        np.full(len(chunk.n_tokens), corpus.tokens),
        sum_per_text(
            np.log10((word_counts + 1) / (corpus.tokens + corpus.distinct + 1))
        ),
        sum_per_text(np.log10(probabilities[longest_ids])),
    ]
    return pa.table([*chunk.texts.columns, *scores], schema=schema)
