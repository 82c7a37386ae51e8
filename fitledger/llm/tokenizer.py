"""Byte-level BPE tokenization that encodes each distinct word only once per batch."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from fitledger.llm.arrays import (
    strings_from_buffers,
    lengths_to_offsets,
    ranges,
    strings_to_buffers,
)

# Regex used by the ByteLevel pre-tokenizer to split text before BPE merges are applied.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# On words much longer than this (including leading whitespace), tiktoken is slow and eventually overflows its stack.
MAX_PLAIN_WORD_LENGTH = 2000


class ByteBpe:
    """A BPE tokenizer that matches the ``tokenizers`` library on the same JSON file and is about ten times as fast.

    The file is read on the driver and serialized with the tasks. Special tokens are recognized in the text but never
    added. Very long words and words containing a special token fall back to the ``tokenizers`` library.
    """

    def __init__(self, path: str | Path) -> None:
        self._json = Path(path).read_bytes()
        spec = json.loads(self._json)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            model["type"] != "BPE"
            or spec["normalizer"]
            or not is_byte_level
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(f"The ids of {path} are not in the order of its merges.")
        self._special_names = [token["content"] for token in spec["added_tokens"]]
        if any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in spec["added_tokens"]
        ):
            raise ValueError(f"The special tokens of {path} reach across words.")
        special_ids = {token["id"] for token in spec["added_tokens"]}
        char_to_byte = _unicode_to_bytes()
        self._ranks = {
            bytes(map(char_to_byte.get, token)): rank
            for token, rank in model["vocab"].items()
            if rank not in special_ids
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._json)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, or an empty array for a null text."""
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = _word_start_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = strings_from_buffers(data, word_offsets).dictionary_encode()
        word_ids = words.indices.to_numpy()
        first_words = np.searchsorted(word_offsets, text_offsets)

        at_text_edge = np.zeros(len(words.dictionary), bool)
        at_text_edge[word_ids[first_words[first_words < len(word_ids)]]] = True
        at_text_edge[word_ids[first_words[first_words > 0] - 1]] = True
        tokens, starts, counts = self._encode_words(words.dictionary, at_text_edge)

        counts = counts[word_ids]
        token_ids = tokens[ranges(starts[word_ids], counts)]
        offsets = lengths_to_offsets(counts)[first_words]
        return [token_ids[start:end] for start, end in zip(offsets, offsets[1:])]

    def _encode_words(
        self, words: pa.Array, at_text_edge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all words, plus each word's start offset and token count."""
        lengths = pc.binary_length(words).to_numpy()
        use_fallback = lengths > MAX_PLAIN_WORD_LENGTH
        for special_token in self._special_names:
            use_fallback |= pc.match_substring(words, special_token).to_numpy(
                zero_copy_only=False
            )
        batched = np.flatnonzero(~at_text_edge & ~use_fallback)
        unbatched = np.flatnonzero(at_text_edge | use_fallback)
        # Interior words have leading but no trailing whitespace, so concatenating them does not change their tokens.
        batched_ids = self._encode_text(
            strings_to_buffers(words.take(batched))[0].tobytes().decode(), False
        )
        unbatched_ids = list(
            map(
                self._encode_text,
                words.take(unbatched).to_pylist(),
                use_fallback[unbatched],
            )
        )
        starts, counts = np.empty((2, len(words)), np.int64)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[batched_ids]),
            lengths_to_offsets(lengths[batched]),
        )
        starts[batched], counts[batched], counts[unbatched] = (
            offsets[:-1],
            np.diff(offsets),
            list(map(len, unbatched_ids)),
        )
        starts[unbatched] = (
            len(batched_ids) + lengths_to_offsets(counts[unbatched])[:-1]
        )
        return np.concatenate([batched_ids, *unbatched_ids]), starts, counts

    def _encode_text(self, text: str, use_fallback: bool) -> np.ndarray:
        if use_fallback:
            return np.array(
                self._library.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._encoding.encode_to_numpy(text, disallowed_special=())


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking each space or newline that follows a visible character.

    Splitting at these boundaries is safe: no token spans one or depends on the text beyond it.
    """
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    mask[2:-1] &= data[:-2] != 0xC2
    mask[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return mask


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest run in order from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
