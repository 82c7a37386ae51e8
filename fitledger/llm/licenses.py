"""Detect each file's license from its own notice, falling back to the license file in the nearest enclosing directory.

Headers, other passages and license files are matched to templates by cosine similarity over sparse TF-IDF vectors of
unigrams and bigrams. Text is read once and never shuffled; inheritance is resolved on distinct directories only.
"""

import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    max_by,
    octet_length,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from fitledger.llm.arrays import (
    Words,
    bounded_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    lookup_indices,
    ranges,
    text_slices,
)
from fitledger.llm.frames import materialize_join_side, saved
from fitledger.llm.license_templates import QUALIFIERS, TEMPLATES, TITLES
from fitledger.session import distribute_package

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][a-z0-9-]+|\.lesser)?(\.(txt|md|rst))?$"
)
UNKNOWN_LICENSE = "NOASSERTION"
# A passage is a run of template bigrams with gaps of up to this many unknown bigrams. Every threshold is tried, so a
# notice is detected both when it is next to unrelated text and when it has a name filled in.
PASSAGE_GAP_THRESHOLDS = (0, 3, 12)
# Passages covering less than this fraction of a license file are treated as quotations and ignored.
MIN_FILE_COVERAGE = 0.01
VERSION_PATTERN = re.compile(r"(?<![0-9])([0-9])(?: ([0-9]))?(?![0-9])")
MAX_SCORES_PER_BATCH = 2**20


def read_templates(folder: str | Path) -> list[tuple[str, str]]:
    """Read full-text templates from a local folder of ``<license>.txt`` files, such as the SPDX license list."""
    return [
        (path.stem, path.read_text(encoding="utf-8"))
        for path in sorted(Path(folder).glob("*.txt"))
    ]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
    titles: Sequence[tuple[str, str]] = TITLES,
) -> DataFrame:
    """Return each file's id, ``path`` and ``license``, with the match's ``similarity`` and source (``found_in``).

    ``templates`` are (license, text) pairs. ``origin`` is ``own`` if a match is found anywhere in the file's text; the
    longest match takes precedence. It is ``inherited`` if the file's directory or an ancestor has a license file, such
    as ``LICENSE`` or ``COPYING.txt``. Otherwise it is ``none`` and the match columns are null. An unrecognized license
    file resolves to ``NOASSERTION`` and still overrides those in ancestor directories. If a directory has several, the
    one with the highest similarity is used, with ties broken by path.

    A text that starts with one of ``titles`` is assigned that license, regardless of any it quotes. A match that
    differs from its template in version, or in a qualifier such as "Lesser" or "NoDerivatives", is ``NOASSERTION``.

    Paths are slash-separated, and empty or ``.`` segments are ignored. A file with a null path inherits no license, and
    null text is treated as empty. Each input row produces one output row regardless of its id, so empty input gives
    empty output. Other columns are ignored.
    """
    distribute_package(files.sparkSession)
    path = col(path_col)
    is_license_file = coalesce(path.rlike(LICENSE_FILE_PATTERN), lit(False))
    matches = saved(
        files.select(
            col(id_col).alias("id"),
            path.alias("path"),
            _directory(path).alias("directory"),
            is_license_file.alias("is_license_file"),
            LicenseMatcher(templates, min_similarity, titles)
            .column(col(text_col), is_license_file)
            .alias("match"),
        )
    )
    license_name = coalesce(
        "match.license", when(col("is_license_file"), UNKNOWN_LICENSE)
    )
    evidence = struct(
        license_name.alias("license"), "match.similarity", col("path").alias("found_in")
    )
    matches = matches.withColumn("own", when(license_name.isNotNull(), evidence))

    inherited = materialize_join_side(
        _resolve_inherited_licenses(matches),
        64 + octet_length("directory") + octet_length("inherited.found_in"),
    )
    origin = (
        when(col("own").isNotNull(), "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = matches.join(inherited, "directory", "left").withColumn(
        "governing", coalesce("own", "inherited")
    )
    return resolved.select(
        col("id").alias(id_col), "path", "governing.*", origin.alias("origin")
    )


def _directory(path: Column) -> Column:
    """Return the normalized parent directory, with one slash before each segment. The root is an empty string."""
    return regexp_replace(
        regexp_replace(concat(lit("/"), path), r"/(\.?/)++", "/"), "/[^/]*$", ""
    )


def _resolve_inherited_licenses(matches: DataFrame) -> DataFrame:
    """Return the nearest license file's match for each directory that has one, either directly or in an ancestor."""
    sort_key = struct(-coalesce("own.similarity", lit(0.0)), "path", "own")
    declared = matches.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    declared = declared.agg(F.min(sort_key)["own"].alias("stated"))
    declared = materialize_join_side(
        declared, 64 + octet_length("ancestor") + octet_length("stated.found_in")
    )
    segments = split("directory", "/")
    ancestors = transform(
        segments, lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/")
    )
    dir_ancestors = (
        matches.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest = max_by("stated", F.length("ancestor")).alias("inherited")
    return dir_ancestors.join(declared, "ancestor").groupBy("directory").agg(nearest)


class LicenseMatcher:
    """An inverted index from terms to templates and titles. IDF weights treat each license as one document.

    ``names`` holds the license of each template and title, followed by ``UNKNOWN_LICENSE`` for matches with a
    conflicting version or qualifier.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_similarity: float,
        titles: Sequence[tuple[str, str]] = (),
    ) -> None:
        if not templates:
            raise ValueError("There must be at least one template.")
        names, texts = zip(*templates, *titles)
        self.names = pa.array([*names, UNKNOWN_LICENSE])
        self.min_similarity = min_similarity
        words = Words.alphanumeric(pa.array(texts))
        self.vocabulary = words.vocabulary
        offsets = lengths_to_offsets(words.per_text)
        self.is_title = np.arange(len(names)) >= len(templates)
        self.title_lengths = np.unique(words.per_text[self.is_title])
        self.has_version = [bool(re.search(r"-[0-9]\.[0-9]", name)) for name in names]
        self.marks = [
            _extract_qualifiers_and_version(words, *template)
            for template in zip(offsets, words.per_text, self.has_version)
        ]
        bigram_codes = self._pair_codes(words.ids.astype(np.int64), offsets)
        self.pairs = pa.array(np.unique(bigram_codes[bigram_codes >= 0]))
        self.n_terms = len(self.vocabulary) + len(self.pairs)

        template, term, term_freq = self._count(
            self._terms(words), offsets[:-1], words.per_text
        )
        license_ids = np.unique(names, return_inverse=True)[1]
        doc_freq = np.bincount(
            np.unique([term, license_ids[template]], axis=1)[0], minlength=self.n_terms
        )
        self.unseen_weight = 1 + np.log(license_ids.max() + 2)
        self.rarity = self.unseen_weight - np.log(doc_freq + 1)
        weights = term_freq * self.rarity[term]
        self.norms = np.sqrt(np.bincount(template, weights**2, len(names)))
        order = np.argsort(term, kind="stable")
        self.n_postings = np.bincount(term, minlength=self.n_terms)
        self.posted_template, self.posted_weight = (
            template[order],
            (weights / self.norms[template])[order],
        )

    def column(self, text: Column, is_license_file: Column) -> Column:
        @arrow_udf("license string, similarity double")
        def match_licenses(texts: pa.Array, license_file_mask: pa.Array) -> pa.Array:
            best = np.empty(len(texts), np.int64)
            similarity = np.empty(len(texts))
            for chunk in text_slices(texts):
                best[chunk], similarity[chunk] = self.match(
                    texts[chunk],
                    license_file_mask[chunk].to_numpy(zero_copy_only=False),
                )
            columns = self.names.take(pa.array(best, mask=best < 0)), pa.array(
                similarity, mask=best < 0
            )
            return pa.StructArray.from_arrays(columns, ["license", "similarity"])

        return match_licenses(text, is_license_file)

    def match(
        self, texts: pa.Array, is_license_file: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best match as an index into ``names`` (-1 if none), and its cosine similarity.

        Texts flagged in ``is_license_file`` are also scored as whole documents.
        """
        words = Words.alphanumeric(texts)
        terms = self._terms(words)
        offsets = lengths_to_offsets(words.per_text)
        passages = _find_passages(terms[1] >= 0, offsets)
        headings = self._headings(terms[1] >= 0, offsets)
        is_license_file = is_license_file & (words.per_text > 0)
        passage_to_text = np.searchsorted(offsets, passages[0], "right") - 1
        passages = passages[
            :,
            passages[1]
            >= MIN_FILE_COVERAGE * (is_license_file * words.per_text)[passage_to_text],
        ]
        starts, lengths = np.hstack(
            [
                headings,
                passages,
                [offsets[:-1][is_license_file], words.per_text[is_license_file]],
            ]
        )
        is_heading = np.arange(len(starts)) < headings.shape[1]
        template = np.empty(len(starts), np.int64)
        cosine = np.empty(len(starts))
        for chunk in bounded_slices(lengths * len(self.names), MAX_SCORES_PER_BATCH):
            cosines = self._cosines(terms, starts[chunk], lengths[chunk]) * (
                is_heading[chunk, None] == self.is_title
            )
            template[chunk], cosine[chunk] = cosines.argmax(axis=1), cosines.max(
                axis=1
            ).round(12)

        candidates = np.flatnonzero(cosine >= self.min_similarity)
        candidates = candidates[
            np.lexsort(
                (
                    starts[candidates],
                    -(cosine**4 * self.norms[template])[candidates],
                    ~is_heading[candidates],
                )
            )
        ]
        text_indices, first = np.unique(
            np.searchsorted(offsets, starts[candidates], "right") - 1, return_index=True
        )
        best = np.full(len(texts), -1)
        similarity = np.zeros(len(texts))
        for text_idx, span_idx in zip(text_indices, candidates[first]):
            is_same_variant = (
                _extract_qualifiers_and_version(
                    words,
                    starts[span_idx],
                    lengths[span_idx],
                    self.has_version[template[span_idx]],
                )
                == self.marks[template[span_idx]]
            )
            best[text_idx], similarity[text_idx] = (
                template[span_idx] if is_same_variant else len(self.names) - 1
            ), cosine[span_idx]
        return best, similarity

    def _headings(
        self, starts_known_bigram: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return ``[starts, lengths]`` of heading spans, one per title length for each text starting with a known bigram."""
        text_indices = np.flatnonzero(np.diff(offsets))
        text_indices = text_indices[starts_known_bigram[offsets[text_indices]]]
        lengths = np.minimum(np.diff(offsets)[text_indices, None], self.title_lengths)
        return np.array(
            [offsets[text_indices].repeat(len(self.title_lengths)), lengths.ravel()]
        )

    def _pair_codes(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode the bigram at each position as an integer, or -1 if either word is unknown or the text ends there."""
        next_ids = np.roll(word_ids, -1)
        next_ids[offsets[offsets > 0] - 1] = -1
        return np.where(
            (word_ids >= 0) & (next_ids >= 0),
            word_ids * len(self.vocabulary) + next_ids,
            -1,
        )

    def _terms(self, words: Words) -> np.ndarray:
        """Return the unigram and bigram term ids at each position, with -1 for out-of-vocabulary terms."""
        word_ids = lookup_indices(words.vocabulary, self.vocabulary)[words.ids]
        bigram_ids = lookup_indices(
            pa.array(self._pair_codes(word_ids, lengths_to_offsets(words.per_text))),
            self.pairs,
        )
        return np.array(
            [word_ids, np.where(bigram_ids >= 0, len(self.vocabulary) + bigram_ids, -1)]
        )

    def _count(
        self, terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Count known terms per passage, returning parallel arrays of passage index, term id and term frequency."""
        n_bigrams = np.maximum(lengths - 1, 0)
        passage = np.concatenate(
            [lengths_to_run_ids(lengths), lengths_to_run_ids(n_bigrams)]
        )
        term = np.concatenate(
            [terms[0][ranges(starts, lengths)], terms[1][ranges(starts, n_bigrams)]]
        )
        flat_indices, term_freq = np.unique(
            (passage * self.n_terms + term)[term >= 0], return_counts=True
        )
        return *np.divmod(flat_indices, self.n_terms), term_freq

    def _cosines(
        self, terms: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return passage-by-template cosine similarities. Each occurrence of an unknown term counts as a distinct term."""
        passage, term, term_freq = self._count(terms, starts, lengths)
        weights = term_freq * self.rarity[term]
        n_templates = len(self.is_title)
        n_unknown = 2 * lengths - 1 - np.bincount(passage, term_freq, len(starts))
        norms = np.sqrt(
            np.bincount(passage, weights**2, len(starts))
            + n_unknown * self.unseen_weight**2
        )
        n_postings = self.n_postings[term]
        postings = ranges(lengths_to_offsets(self.n_postings)[term], n_postings)
        entry = lengths_to_run_ids(n_postings)
        flat_indices = passage[entry] * n_templates + self.posted_template[postings]
        dot_products = np.bincount(
            flat_indices,
            weights[entry] * self.posted_weight[postings],
            len(starts) * n_templates,
        )
        return dot_products.reshape(-1, n_templates) / norms[:, None]


def _extract_qualifiers_and_version(
    words: Words, start: int, length: int, has_version: bool
) -> tuple:
    """Extract a passage's qualifiers and first version number, which distinguish related licenses."""
    tokens = words.vocabulary.take(words.ids[start : start + length]).to_pylist()
    version = has_version and VERSION_PATTERN.search(" ".join(tokens))
    return QUALIFIERS.intersection(tokens), version and version.groups("0")


def _find_passages(
    starts_known_bigram: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return ``[starts, lengths]`` of candidate passages, in words. Passages never cross text boundaries."""
    positions = np.flatnonzero(starts_known_bigram)
    padded_positions = positions + np.searchsorted(text_offsets, positions, "right") * (
        max(PASSAGE_GAP_THRESHOLDS) + 1
    )
    gaps = np.diff(padded_positions, prepend=-np.inf, append=np.inf) - 1
    bounds = np.hstack(
        [
            [positions[gaps[:-1] > max_gap], positions[gaps[1:] > max_gap] + 2]
            for max_gap in PASSAGE_GAP_THRESHOLDS
        ]
    )
    starts, ends = np.divmod(np.unique(bounds[0] << 32 | bounds[1]), 2**32)
    return np.array([starts, ends - starts])
