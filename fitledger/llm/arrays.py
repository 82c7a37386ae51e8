"""Small numpy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
_ASCII_SYMBOLS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of its run for every element of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of non-negative longs. Sorting them with their positions in the low bits is far faster."""
    place_bits = len(values).bit_length()
    lost_bits = max(int(values.max(initial=0)).bit_length() + place_bits - 63, 0)
    order = np.sort(values >> lost_bits << place_bits | np.arange(len(values))) & (
        2**place_bits - 1
    )
    # A second sort has to move only the few values that differ in nothing but their lost bits.
    return (
        order.take(np.argsort(values.take(order), kind="stable"))
        if lost_bits
        else order
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ones of non-negative longs in rising order, where each first occurs, and which of them each is."""
    order = stable_argsort(values)
    is_first = np.diff(values.take(order), prepend=-1) > 0
    places = np.empty_like(order)
    places[order] = is_first.cumsum() - 1
    firsts = order.compress(is_first)
    return values.take(firsts), firsts, places


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger item has a slice of its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of whole texts that bound the memory needed for their words."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def splitmix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to 63 bits with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(1)).view(np.int64)


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets between them. Nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The strings between the offsets, without a copy."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The position of each value among the known ones, or -1."""
    return (
        pc.index_in(values, value_set=known.cast(values.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end, as positions in their common vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space. A null text has no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = parts.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        empty = pc.index(encoded.dictionary, "").as_py()
        # White space at either end of a text leaves an empty part there.
        offsets = parts.offsets.to_numpy()
        per_text = np.diff(
            offsets - np.searchsorted(np.flatnonzero(ids == empty), offsets)
        )
        return cls(encoded.dictionary, ids[ids != empty], per_text)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Runs of letters and digits of any script, in lower case."""
        data, offsets = strings_to_buffers(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
            )
        )
        return cls.between_blanks(
            strings_from_buffers(
                data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES), offsets
            )
        )
