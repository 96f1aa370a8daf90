"""BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

Frequent words are encoded once and compiled, with their token IDs, into a minimal transducer that
every executor memory-maps. Other words are encoded on demand with the same merge rules, so the lexicon
affects only performance: token IDs always match the `tokenizers` library. That library provides Unicode
normalization and pre-tokenization; this module implements merging and lookup.
"""

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce
from tokenizers import Tokenizer

from certloom.llm.batches import (
    to_list_array,
    to_python_list,
    slice_batches,
    take_rows,
    text_or_empty,
)
from certloom.llm.corpus_statistics import count_words, get_top_words
from certloom.llm.tokenizing import Chunker, ChunkCache, Ragged, to_ragged_ids
from certloom.llm.transducer import Transducer, compile_transducer
from certloom.llm.workers import WorkerSingleton
from certloom.shipping import register_module_by_value
from certloom.sinks.paths import create_folder, write_bytes
from certloom.sinks.scratch import scratch_path

register_module_by_value(__name__)

LEXICON_WORDS = 100_000
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("lstrip", "rstrip", "single_word", "normalized")


def compile_lexicon(
    documents_df: DataFrame, tokenizer_json: str, n_words: int = LEXICON_WORDS
) -> bytes:
    """Compile the `n_words` most frequent words into a serialized transducer, reusable with any corpus."""
    merger = BpeMerger(tokenizer_json)
    counts_df = count_words(
        documents_df.select(text_or_empty()), Chunker(tokenizer_json).split
    )
    words = to_python_list(get_top_words(counts_df, n_words)["word"])
    return compile_transducer({word.encode(): merger.encode(word) for word in words})


class BpeCodec:
    """Encodes and decodes DataFrames using a tokenizer's JSON definition, without a shuffle.

    Each input row produces one output row, including duplicates and rows with a null doc_id. Null text
    encodes to an empty array, and null IDs decode to an empty string. Text is never truncated or padded,
    and special tokens are neither added nor skipped.
    """

    def __init__(self, spark: SparkSession, tokenizer_json: str, lexicon: bytes):
        file_name = f"lexicon-{uuid4().hex}.bin"
        lexicon_dir = scratch_path(spark, "lexicon")
        write_bytes(spark, f"{lexicon_dir}/{file_name}", lexicon)
        spark.sparkContext.addFile(f"{create_folder(spark, lexicon_dir)}/{file_name}")
        self.coder = WorkerSingleton(spark, _WorkerCodec, tokenizer_json, file_name)

    def encode(
        self, documents_df: DataFrame, *, with_decoded: bool = False
    ) -> DataFrame:
        """Return doc_id and token `ids` per row. `with_decoded` adds `decoded` text to expose round-trip loss."""
        codec = self.coder
        input_df = documents_df.select("doc_id", text_or_empty())

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                columns = {
                    "doc_id": batch["doc_id"],
                    "ids": codec.get().encode(batch["text"]),
                }
                if with_decoded:
                    columns["decoded"] = codec.get().decode(columns["ids"])
                yield pa.record_batch(columns)

        schema = f"doc_id {input_df.dtypes[0][1]}, ids array<int>"
        return input_df.mapInArrow(
            encode_batches, f"{schema}, decoded string" if with_decoded else schema
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return doc_id and the text `decoded` from `ids` per row. Out-of-vocabulary IDs are skipped."""
        codec = self.coder
        input_df = encoded_df.select(
            "doc_id",
            coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids"),
        )

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": codec.get().decode(batch["ids"]),
                    }
                )

        return input_df.mapInArrow(
            decode_batches, f"doc_id {input_df.dtypes[0][1]}, decoded string"
        )


class BpeMerger:
    """Exact BPE encoder. Merges the lowest-ranked pair of adjacent symbols first, breaking ties left to right."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            flag
            for flag in _UNSUPPORTED_TOKEN_FLAGS
            if any(token[flag] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE tokenizers are supported, not {model['type']} with {unsupported}"
            )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.decoder = tokenizer.decoder
        self.vocabulary = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[self.vocabulary[left], self.vocabulary[right]] = (
                rank,
                self.vocabulary[left + right],
            )
        self.added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, text: str) -> list[int]:
        """Encode text into token IDs."""
        ids = []
        for part in self.added_pattern.split(text):
            if part in self.added:
                ids.append(self.added[part])
                continue
            part = (
                self.normalizer.normalize_str(part)
                if self.normalizer is not None
                else part
            )
            for word, _ in (
                self.splitter.pre_tokenize_str(part)
                if self.splitter is not None
                else [(part, None)]
            ):
                ids += self._merge(word) if word else []
        return ids

    def _merge(self, word: str) -> list[int]:
        """Apply BPE merges using a heap of candidates over a linked list of symbols, which scales to long words."""
        chars = [*word[:-1], word[-1] + self.word_end]
        symbols = [
            symbol for symbol in map(self.vocabulary.get, chars) if symbol is not None
        ]
        merges = self.merges
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(merges.get, zip(symbols, symbols[1:])))
            if merge
        ]
        heapify(heap)
        symbols.append(None)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        while heap:
            merge, pos = heappop(heap)
            right = next_pos[pos]
            if merges.get((symbols[pos], symbols[right])) is not merge:
                continue
            symbols[pos], symbols[right] = merge[1], None
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if merge := merges.get((symbols[left], symbols[pos])):
                heappush(heap, (merge, left))
            if merge := merges.get((symbols[pos], symbols[right])):
                heappush(heap, (merge, pos))
        return [symbol for symbol in symbols if symbol is not None]


class _WorkerCodec:
    """Per-worker state for encoding and decoding Arrow arrays."""

    def __init__(self, tokenizer_json: str, lexicon_name: str):
        merger = BpeMerger(tokenizer_json)
        self.chunker = Chunker(tokenizer_json)
        self.lexicon = Transducer(SparkFiles.get(lexicon_name))
        self.unseen = ChunkCache(
            lambda words: to_ragged_ids([merger.encode(word) for word in words])
        )
        self.decoder = merger.decoder
        id_to_token = {
            token_id: token
            for token, token_id in (merger.vocabulary | merger.added).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_list_array(*self.chunker.encode(texts, self._encode_words))

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy()
        tokens = self.tokens.take(
            np.minimum(flat_ids.view(np.uint32), len(self.tokens) - 1)
        )
        offsets = offsets - offsets[0]
        skipped_counts = np.searchsorted(
            np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)), offsets
        )
        tokens = to_list_array(tokens.drop_null(), offsets - skipped_counts)
        if self.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self.decoder.decode(to_python_list(row.values)) for row in tokens],
            pa.string(),
        )

    def _encode_words(self, words: pa.Array) -> Ragged:
        is_hit, hit_ids, hit_offsets = self.lexicon.look_up(words)
        miss_ids, miss_offsets = self.unseen(words.filter(~is_hit))
        offsets = np.concatenate([hit_offsets, miss_offsets[1:] + len(hit_ids)])
        row_indices = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )
        return take_rows(np.concatenate([hit_ids, miss_ids]), offsets, row_indices)
