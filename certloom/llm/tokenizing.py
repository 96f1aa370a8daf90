"""Tokenize texts with the tokenizers library, caching the ids of distinct words on each worker.

A BPE tokenizer never merges across pre-tokenization boundaries. Some of these boundaries can be detected
from two or three bytes, so texts are split there with numpy, the distinct *chunks* are encoded, and
their ids are reassembled. The result is identical to encoding each text in full.
"""

import json
import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from certloom.llm.batches import (
    EncodedWords,
    to_binary_array,
    to_python_list,
    hash_words,
    lengths_to_offsets,
    take_rows,
    utf8_bytes,
)
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

MEMO_BYTES = 64 << 20
_CHUNKS_PER_CALL = 128

# Split pattern used by tokenizers that add end-of-word markers and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Pre-tokenizer and normalizer steps that are known to preserve chunk boundaries.
_SPLITTING_STEPS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)
_NORMALIZING_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

Ragged = tuple[np.ndarray, np.ndarray]


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Read tokenizer JSON from `tokenizer_dir` (default: $TOKENIZER_DIR). Executors do not need the file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def to_ragged_ids(rows: list[list[int]]) -> Ragged:
    """Convert lists of token ids to a ragged array."""
    return np.fromiter(chain.from_iterable(rows), np.int32), lengths_to_offsets(
        np.fromiter(map(len, rows), np.int64)
    )


class Chunker:
    """Splits texts where whitespace follows a word or punctuation follows a letter.

    If the tokenizer's pipeline is not known to preserve these boundaries, each text is a single chunk.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        reserved_chars = set(
            "".join(token["content"] for token in config["added_tokens"])
        )
        can_chunk = _supports_chunking(config)
        self.spaces = _build_byte_mask(
            set(string.whitespace) - reserved_chars if can_chunk else ()
        )
        self.marks = _build_byte_mask(
            set(string.punctuation) - reserved_chars if can_chunk else ()
        )
        self.letters = _build_byte_mask(string.ascii_letters)
        multibyte_spaces = [
            char for char in map(chr, range(0x80, 0x3001)) if char.isspace()
        ]
        self.wide_space_ends = [
            int.from_bytes(char.encode()[-2:], "big") for char in multibyte_spaces
        ]

    def split(self, texts: pa.Array) -> EncodedWords:
        """Split texts into dictionary-encoded chunks without dropping any bytes."""
        data, offsets = utf8_bytes(texts)
        positions = np.flatnonzero((self.spaces | self.marks)[data[1:]]) + 1
        current_byte = data[positions]
        prev_byte = data[positions - 1]
        prev_two_bytes = data[positions - 2].astype(np.uint16) << 8 | prev_byte
        follows_word = (prev_byte > 0x20) & ~np.isin(
            prev_two_bytes, self.wide_space_ends
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            positions[
                self.letters[prev_byte] | (self.spaces[current_byte] & follows_word)
            ]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        return EncodedWords(
            chunks.dictionary,
            chunks.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(
        self, texts: pa.Array, encode_chunks: Callable[[pa.Array], Ragged]
    ) -> Ragged:
        """Return the token ids of each text, using `encode_chunks` to encode the distinct chunks."""
        chunks = self.split(texts)
        ids, chunk_offsets = take_rows(*encode_chunks(chunks.distinct), chunks.codes)
        return ids, chunk_offsets[chunks.offsets]


class ChunkCache:
    """Per-worker cache of token ids by chunk, cleared when it exceeds MEMO_BYTES.

    Chunks are looked up by hash, then checked for equality. The flat arrays use a quarter of a dict's memory.
    """

    def __init__(self, encode: Callable[[list[str]], Ragged]):
        self.encode = encode
        self._forget()

    def __call__(self, chunks: pa.Array) -> Ragged:
        """Return the token ids of distinct chunks, encoding and storing any cache misses."""
        if (
            sum(
                array.nbytes
                for array in (
                    self.chunks,
                    self.ids,
                    self.offsets,
                    self.hashes,
                    self.rows,
                )
            )
            > MEMO_BYTES
        ):
            self._forget()
        hashes = hash_words(chunks)
        order = np.argsort(hashes)
        positions = np.searchsorted(self.hashes, hashes[order])
        rows = np.empty(len(chunks), np.int32)
        rows[order] = self.rows[positions.clip(max=len(self.rows) - 1)]
        is_miss = pc.not_equal(self.chunks.take(rows), chunks).to_numpy(
            zero_copy_only=False
        )[order]
        misses = order[is_miss]
        positions = positions[is_miss]

        ids, offsets = self.encode(to_python_list(chunks.take(misses)))
        rows[misses] = len(self.chunks) + np.arange(len(misses))
        self.hashes, self.rows = np.insert(
            self.hashes, positions, hashes[misses]
        ), np.insert(self.rows, positions, rows[misses])
        self.chunks = pa.concat_arrays([self.chunks, chunks.take(misses)])
        self.ids, self.offsets = np.append(self.ids, ids), np.append(
            self.offsets, offsets[1:] + len(self.ids)
        )
        return take_rows(self.ids, self.offsets, rows)

    def _forget(self) -> None:
        """Reset the cache, keeping the empty chunk as a sentinel so lookups always have a row to compare with."""
        self.chunks, (self.ids, self.offsets) = pa.array([""]), to_ragged_ids([[]])
        self.hashes, self.rows = hash_words(self.chunks), np.zeros(1, np.int32)


class DocumentEncoder:
    """Executor-side encoder that tokenizes full texts without special tokens and appends `end_id` to each."""

    def __init__(self, tokenizer_json: str, end_id: int):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.chunker = Chunker(tokenizer_json)
        self.memo = ChunkCache(lambda chunks: _encode_chunks(tokenizer, chunks))
        self.end_id = end_id

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        ids, offsets = self.chunker.encode(texts, self.memo)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> Ragged:
    """Encode chunks in batches, passing them as pre-tokenized input so one call encodes many independently."""
    ids, lengths = [], []
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks[start : start + _CHUNKS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        ).tolist()
    return np.array(ids, np.int32), lengths_to_offsets(np.array(lengths, np.int64))


def _supports_chunking(config: dict) -> bool:
    pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
    pre_tokenizers = [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in pre_tokenizers
    ]
    unsupported_flags = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        pre_tokenizers in _SPLITTING_STEPS
        and all(
            step in _NORMALIZING_STEPS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _get_pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def _build_byte_mask(chars) -> np.ndarray:
    return np.isin(np.arange(256), [ord(char) for char in chars])
