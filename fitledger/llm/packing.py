"""Pack examples into sequences using the dot-product heuristic for vector bin packing (Panigrahy et al., 2011).

Each sequence has limits on tokens, segments and loss tokens. The packer greedily adds the unassigned piece whose demand
has the largest dot product with the remaining capacity, which fills all three dimensions evenly. Each task tokenizes
and packs its own partition in pools of bounded size, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructType

from fitledger.llm.arrays import SLICE_BYTES, bounded_slices
from fitledger.llm.tokenizer import ByteBpe
from fitledger.session import distribute_package

TOKEN_ID_BYTES = 4
SEQUENCES_PER_TASK = 2**33


@dataclass(frozen=True)
class SequenceLimits:
    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    id: Any
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


def pack_examples(
    examples: DataFrame,
    tokenizer: ByteBpe,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per piece with its ``sequence_id`` and ``offset``.

    An example consists of its prompt tokens (masked from the loss), its text tokens and ``end_id``. It is split only if
    it exceeds a limit on its own, and every token belongs to exactly one piece. Each piece has the example's id, its
    ``start`` within the example's ``doc_tokens``, its ``length``, the number of trailing ``loss_tokens``, and its token
    ``ids`` as little-endian 32-bit integers. Pieces in a sequence are contiguous from offset 0. Sequence ids are unique
    but not consecutive.

    Null texts and prompts are treated as empty, so an example with neither contains only ``end_id``. Rows with null or
    duplicate ids are packed normally. Ties between pieces are broken by ascending id. Other columns are ignored, and
    empty input gives empty output.
    """
    distribute_package(examples.sparkSession)
    prompt = col(prompt_col) if prompt_col else lit("")
    df = examples.select(
        col(id_col).alias("id"), prompt.alias("prompt"), col(text_col).alias("text")
    )
    schema = StructType().add("id", df.schema["id"].dataType)
    for name in (*Piece._fields[1:], "sequence_id", "offset"):
        schema.add(name, BinaryType() if name == "ids" else LongType())
    pack_fn = partial(
        _pack_partition, tokenizer, end_id, limits, pool_size, to_arrow_schema(schema)
    )
    # Sort within partitions so that a retried task produces the same sequences.
    sorted_df = df.sortWithinPartitions("id", "prompt", "text")
    return sorted_df.mapInArrow(pack_fn, schema).withColumnRenamed("id", id_col)


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return one row per ``pack_examples`` sequence, with ``ids`` padded to ``length`` and segment sizes in order."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "loss_tokens", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        rpad(
            token_ids,
            length * TOKEN_ID_BYTES,
            lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little")),
        ).alias("ids"),
        col("pieces.length").alias("segment_lengths"),
        col("pieces.loss_tokens").alias("segment_loss_tokens"),
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Fill bins one at a time and yield the item indices in each. ``demands`` has one column per item.

    Dimensions are normalized by capacity and weighted by mean demand, so the most constrained has the highest weight.
    """
    weighted = demands * (demands.mean(axis=1) / capacity.astype(float) ** 3)[:, None]
    unassigned = np.ones(demands.shape[1], bool)
    # All empty bins have the same capacity, so the order in which items open a new bin can be precomputed.
    for item in np.argsort(-(capacity @ weighted), kind="stable").tolist():
        remaining, bin_items = capacity, []
        while unassigned[item]:
            unassigned[item], remaining = False, remaining - demands[:, item]
            bin_items.append(item)
            candidates = np.flatnonzero(
                unassigned & (demands <= remaining[:, None]).all(axis=0)
            )
            if len(candidates):
                item = int(candidates[np.argmax(remaining @ weighted[:, candidates])])
        if bin_items:
            yield bin_items


def _pack_partition(
    tokenizer: ByteBpe,
    end_id: int,
    limits: SequenceLimits,
    pool_size: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequence_id = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
    pieces = (
        piece
        for example in _tokenize(tokenizer, end_id, batches)
        for piece in _cut(*example, limits)
    )
    for pool in batched(pieces, pool_size):
        demands = np.array(
            [(piece.length, 1, piece.loss_tokens) for piece in pool]
        ).T.copy()
        packed_rows = []
        for bin_items in pack_bins_by_dot_product(demands, np.array(astuple(limits))):
            offset = 0
            for item in bin_items:
                packed_rows.append((*pool[item], sequence_id, offset))
                offset += pool[item].length
            sequence_id += 1
        yield pa.record_batch(
            [list(column) for column in zip(*packed_rows)], schema=schema
        )


def _tokenize(
    tokenizer: ByteBpe, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[Any, np.ndarray, int]]:
    """Yield each example's id, token ids and prompt length in tokens."""
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy()
            for name in ("prompt", "text")
        )
        for chunk in bounded_slices(row_bytes, SLICE_BYTES):
            rows = batch[chunk]
            prompts = tokenizer.encode(rows["prompt"])
            texts = tokenizer.encode(rows["text"])
            for example_id, prompt, text in zip(rows["id"].to_pylist(), prompts, texts):
                yield example_id, np.concatenate(
                    [prompt, text, end_token], dtype="<u4"
                ), len(prompt)


def _cut(
    example_id: Any, tokens: np.ndarray, prompt_length: int, limits: SequenceLimits
) -> Iterator[Piece]:
    start = 0
    while start < len(tokens):
        loss_start = max(start, prompt_length)
        end = min(len(tokens), start + limits.tokens, loss_start + limits.loss_tokens)
        yield Piece(
            example_id,
            start,
            end - start,
            max(end - loss_start, 0),
            len(tokens),
            tokens[start:end].tobytes(),
        )
        start = end
