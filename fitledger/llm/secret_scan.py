"""Detect keys, tokens and passwords in text using regex patterns and Shannon entropy.

A *candidate* is a contiguous run of characters from one class, such as hexadecimal digits. Entropy is computed over a
sliding window. Each step only updates the counts of the incoming and outgoing characters, so it takes constant time.
Runs of windows that meet the class's threshold are reported as secrets unless they match the allow list. Texts are
scanned within their partitions, so no shuffle is needed.
"""

import hashlib
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fitledger.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    ranges,
    strings_to_buffers,
    text_slices,
)
from fitledger.session import distribute_package

SPANS_SCHEMA = "array<struct<kind string, start int, end int, value_start int, certain boolean, entropy double>>"
# Long candidates are split into lanes of this many windows, and all lanes advance together in one vectorized step.
WINDOWS_PER_LANE = 128
# Fixed-point unit for entropy, so that sliding-window updates accumulate no rounding error.
ENTROPY_UNIT = 2.0**-32
CONTEXT_BYTES = 32


class SecretPattern(NamedTuple):
    """A secret regex. Matches are leftmost and non-overlapping; the last group needs at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII character set. A run of ``window`` characters is flagged at ``min_bits`` or more of entropy per character."""

    kind: str
    characters: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not self.characters.isascii() or not 2 <= self.window <= 255:
            raise ValueError(
                f"{self.kind} needs ASCII characters and a window of 2 to 255."
            )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{14,})"),
    SecretPattern("hex", r"([0-9a-f]{16,})"),
)
# About 95% of random windows meet these thresholds, and longer secrets have multiple windows that can match.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", string.hexdigits, 20, 3.0),
    CharacterClass("random_base32", string.ascii_uppercase + "234567", 20, 3.5),
    CharacterClass(
        "random_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)
_IDENTIFIER_PATTERN = r"[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+|As|At|By|Id|If|In|Is|No|Of|On|Or|To|Up)*+[A-Z]*+[0-9]*+"
# Words, numbers, identifiers and paths; UUIDs; integrity hashes; alphabets; and placeholder secrets.
ALLOWED_VALUE_PATTERNS = (
    rf"\A{_IDENTIFIER_PATTERN}(?:[+/_-]{_IDENTIFIER_PATTERN})*+\Z",
    r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z",
    r"\Asha(1|256|384|512)-",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|changeme|redacted",
)
# Prefixes that indicate a checksum or an embedded file.
ALLOWED_PREFIX_PATTERNS = (
    r"""(?i)\b(md5|sha-?[0-9]+|checksum|commit|etag)["']? *[:=]? *["']?\Z""",
    r";base64,\Z",
)


@dataclass(frozen=True)
class AllowList:
    """False-positive filters: regexes for a value and its preceding text, and SHA-256 digests of known safe values."""

    values: Sequence[str] = ALLOWED_VALUE_PATTERNS
    leads: Sequence[str] = ALLOWED_PREFIX_PATTERNS
    digests: frozenset[str] = frozenset()

    def allows(self, value: str, prefix: str) -> bool:
        return (
            any(re.search(pattern, value) for pattern in self.values)
            or any(re.search(pattern, prefix) for pattern in self.leads)
            or hashlib.sha256(value.encode()).hexdigest() in self.digests
        )


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    certain: bool
    entropy: float | None


@dataclass(frozen=True)
class SecretScanner:
    forms: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: AllowList = AllowList()

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        return [
            text_spans
            for batch_slice in text_slices(texts)
            for text_spans in self._scan(texts[batch_slice])
        ]

    def _scan(self, texts: pa.Array) -> Iterator[list[Span]]:
        data, offsets = strings_to_buffers(texts)
        content = data.tobytes()
        spans_by_row = [[] for _ in range(len(texts))]
        for kind, pattern, min_length in self.forms:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                for match in re.compile(pattern.encode()).finditer(
                    content, offsets[row], offsets[row + 1]
                ):
                    if len(match[match.re.groups]) >= min_length:
                        spans_by_row[row].append(
                            Span(
                                kind,
                                *match.span(),
                                match.start(match.re.groups),
                                True,
                                None,
                            )
                        )
        for char_class in self.classes:
            for row, start, end, entropy in _find_high_entropy_spans(
                data, offsets, char_class
            ):
                prefix = content[
                    max(offsets[row], start - CONTEXT_BYTES) : start
                ].decode(errors="ignore")
                if not self.allow_list.allows(content[start:end].decode(), prefix):
                    spans_by_row[row].append(
                        Span(char_class.kind, start, end, start, False, entropy)
                    )
        kinds = [rule.kind for rule in (*self.forms, *self.classes)]
        for spans, text_start, end in zip(spans_by_row, offsets, offsets[1:]):
            sorted_spans = sorted(
                _drop_covered_spans(spans),
                key=lambda span: (span.start, kinds.index(span.kind)),
            )
            yield sorted_spans and _to_code_point_offsets(
                sorted_spans, data[text_start:end], text_start
            )


def find_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the ``spans`` of its detected secrets, ordered by start and then by kind.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``value_start`` where the secret
    value begins. Pattern matches are marked ``certain``, may overlap, and are never suppressed. Entropy-based spans
    report their maximum window ``entropy`` and are dropped if contained in another span.

    Texts are never truncated. Null and empty texts have no spans. Rows with null or duplicate ids are scanned normally,
    other columns are ignored, and empty input returns no rows.
    """
    distribute_package(docs.sparkSession)
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))

    @arrow_udf(SPANS_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.spans(texts), arrow_type)

    return docs.select(id_col, scan_batch(text_col).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text_col: str = "text",
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret or group of overlapping secrets with ``replacement``, preserving all rows, columns and nulls."""
    distribute_package(docs.sparkSession)

    def redact_text(text: str | None, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: span.value_start):
            if span.value_start >= cursor:
                parts += text[cursor : span.value_start], replacement
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]]) if spans else text

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(redact_text, texts.to_pylist(), scanner.spans(texts))), pa.string()
        )

    return docs.withColumn(text_col, redact_batch(text_col))


def window_entropies(
    data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a flat array of entropies (bits per character) for ``n_windows`` consecutive windows from each start."""
    n_lanes = -(-n_windows // WINDOWS_PER_LANE)
    lane_offsets = ranges(np.zeros_like(n_lanes), n_lanes) * WINDOWS_PER_LANE
    lane_starts = starts.repeat(n_lanes) + lane_offsets
    lengths = np.minimum(n_windows.repeat(n_lanes) - lane_offsets, WINDOWS_PER_LANE)
    # Lookup table for the increase in sum(count * log2(count)) when a character's count is incremented.
    count_values = np.arange(1, window_size + 1)
    deltas = np.diff(
        np.rint(count_values * np.log2(count_values) / ENTROPY_UNIT).astype(np.int64),
        prepend=0,
    )

    lanes = np.arange(len(lane_starts))
    output_offsets = lengths_to_offsets(lengths)
    counts = np.zeros((len(lanes), 128), np.uint8)
    running_sums = np.zeros(len(lanes), np.int64)
    window_sums = np.empty(output_offsets[-1], np.int64)
    for shift in range(1 - window_size, lengths.max(initial=1 - window_size)):
        lanes = lanes[lengths[lanes] > shift]
        if shift > 0:
            outgoing = lanes, data[lane_starts[lanes] + shift - 1]
            counts[outgoing] -= 1
            running_sums[lanes] -= deltas[counts[outgoing]]
        incoming = lanes, data[lane_starts[lanes] + shift + window_size - 1]
        running_sums[lanes] += deltas[counts[incoming]]
        counts[incoming] += 1
        if shift >= 0:
            window_sums[output_offsets[lanes] + shift] = running_sums[lanes]
    return np.log2(window_size) - window_sums * (ENTROPY_UNIT / window_size)


def _find_candidate_runs(
    data: np.ndarray, offsets: np.ndarray, char_class: CharacterClass
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs at least one window long. Runs never cross text boundaries."""
    is_member = np.isin(np.arange(256), list(char_class.characters.encode())).take(data)
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = is_member[1:] & is_member[:-1]
    continues_run[offsets] = False
    boundaries = np.flatnonzero(continues_run[1:] != continues_run[:-1])
    starts = boundaries[::2]
    ends = boundaries[1::2] + 1
    is_long_enough = ends - starts >= char_class.window
    return starts[is_long_enough], ends[is_long_enough]


def _find_high_entropy_spans(
    data: np.ndarray, offsets: np.ndarray, char_class: CharacterClass
) -> Iterator[tuple[int, int, int, float]]:
    """Return the text index, start, end and maximum entropy of each run of high-entropy windows.

    Within a candidate, spans are merged across gaps and extended to its edges when the gap is shorter than one window.
    """
    window_size, (starts, ends) = char_class.window, _find_candidate_runs(
        data, offsets, char_class
    )
    n_windows = ends - starts - window_size + 1
    entropy = window_entropies(data, starts, n_windows, window_size)
    is_flagged = entropy >= char_class.min_bits - ENTROPY_UNIT
    if not is_flagged.any():
        return iter(())
    positions = ranges(starts, n_windows)[is_flagged]
    candidate_ids = lengths_to_run_ids(n_windows)[is_flagged]
    first_windows = np.flatnonzero(
        np.append(
            True, (np.diff(candidate_ids) > 0) | (np.diff(positions) >= 2 * window_size)
        )
    )
    start = positions[first_windows]
    end = np.maximum.reduceat(positions, first_windows) + window_size
    starts = starts[candidate_ids[first_windows]]
    ends = ends[candidate_ids[first_windows]]
    start = np.where(start - starts < window_size, starts, start)
    end = np.where(ends - end < window_size, ends, end)
    columns = (
        np.searchsorted(offsets, start, "right") - 1,
        start,
        end,
        np.maximum.reduceat(entropy[is_flagged], first_windows),
    )
    return zip(*(column.tolist() for column in columns))


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.certain or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _to_code_point_offsets(
    spans: list[Span], text_bytes: np.ndarray, text_start: int
) -> list[Span]:
    offsets = np.array([span[1:4] for span in spans]) - text_start
    offsets -= np.searchsorted(np.flatnonzero(text_bytes >> 6 == 0b10), offsets)
    return [
        Span(span.kind, *span_offsets, *span[4:])
        for span, span_offsets in zip(spans, offsets.tolist())
    ]
