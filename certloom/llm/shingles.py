"""Shingle sets: the distinct word k-grams of a text, after lowercasing A-Z and splitting on ASCII whitespace.

A text with fewer than k words has a single shingle containing all of them. A text with no words has none.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from certloom.llm.batches import (
    EncodedWords,
    hash_words,
    lengths_to_offsets,
    split_words,
)
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers in place."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def hash_shingles(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle sets as a ragged array of sorted 64-bit hashes, comparable across batches."""
    words = split_words(pc.ascii_lower(texts))
    codes, starts, offsets = _build_shingle_windows(words, k)
    word_hashes = np.append(hash_words(words.distinct), np.uint64(0))[codes]
    hashes = np.zeros(len(codes) - k + 1, np.uint64)
    for position in range(k):
        hashes += word_hashes[position : position + len(hashes)]
        mix64(hashes)
    return _deduplicate_per_row(hashes[starts], offsets)


def encode_shingles(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle sets as a ragged array of collision-free dictionary codes, valid only within this batch."""
    words = split_words(pc.ascii_lower(texts))
    codes, starts, offsets = _build_shingle_windows(words, k)
    shingle_codes = codes[starts]
    for position in range(1, k):
        combined_codes = (
            shingle_codes.astype(np.int64) * (len(words.distinct) + 1)
            + codes[starts + position]
        )
        shingle_codes = pa.array(combined_codes).dictionary_encode().indices.to_numpy()
    return _deduplicate_per_row(shingle_codes.copy(), offsets)


def _build_shingle_windows(
    words: EncodedWords, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word codes with k - 1 padding codes after each text, and a ragged array of shingle start positions."""
    n_words = np.diff(words.offsets)
    codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], k - 1), len(words.distinct)
    )
    n_shingles = np.maximum(n_words - k + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    text_starts = lengths_to_offsets(n_words + k - 1)
    return (
        codes,
        np.arange(offsets[-1]) + np.repeat((text_starts - offsets)[:-1], n_shingles),
        offsets,
    )


def _deduplicate_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )
