"""Random indexing word vectors, mean-pooled into one vector per text.

Each word has a sparse *index vector* of a few +1 and -1 entries derived from its hash. Its *context vector* is
the sum of its neighbours' index vectors across the corpus, so words in similar contexts get similar vectors.
Context vectors are stored in a fixed number of hash buckets, so memory use does not grow with the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from certloom.llm.batches import (
    hash_words,
    slice_batches,
    split_words,
    utf8_bytes,
    text_or_empty,
)
from certloom.llm.corpus_statistics import sum_over_partitions
from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

HASH_BUCKETS = 1 << 15
DIMENSIONS = 64
_SIGNS = (1, -1, 1, -1)
_SPELLING_DIMENSIONS = 32
_N_TEXT_STATS = 3


def learn_context_vectors(
    documents_df: DataFrame, n_buckets: int = HASH_BUCKETS, n_dims: int = DIMENSIONS
) -> np.ndarray:
    """Compute an L2-normalized context vector per hash bucket from all adjacent word pairs in each text."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(n_buckets * n_dims, np.float32)
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            hashes = hash_words(words.distinct)
            is_text_start = np.zeros(len(words.codes) + 1, bool)
            is_text_start[words.offsets] = True
            left = words.codes[:-1][~is_text_start[1:-1]]
            right = words.codes[1:][~is_text_start[1:-1]]
            vector_starts = _hashes_to_buckets(hashes, n_buckets) * n_dims
            nonzero_dims = (
                hashes.view(np.uint8).reshape(-1, 8).T[: len(_SIGNS)] % n_dims
            ).copy()
            for word, neighbour in ((left, right), (right, left)):
                starts = vector_starts[word]
                for dims, sign in zip(nonzero_dims, _SIGNS):
                    np.add.at(sums, starts + dims[neighbour], np.float32(sign))
        return sums

    vectors = sum_over_partitions(
        documents_df.select(text_or_empty()), sum_partition, n_buckets * n_dims
    ).reshape(n_buckets, n_dims)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


def n_features(context_vectors: np.ndarray) -> int:
    """Return the number of features in a pooled vector."""
    return context_vectors.shape[1] + _SPELLING_DIMENSIONS + _N_TEXT_STATS


def mean_pool(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, followed by three statistics that the mean does not capture.

    These are the log word count, the fraction of distinct words, and the fraction of consecutive repeats.
    A word vector concatenates the context vector with the sum of random vectors for the word's first byte,
    last byte and length. These spelling features represent words too rare to influence their hash bucket.
    """
    words = split_words(texts)
    data, offsets = utf8_bytes(words.distinct)
    first_byte_vecs, last_byte_vecs, length_vecs = np.random.RandomState(0).choice(
        np.float32([-1, 0, 1]), (3, 256, _SPELLING_DIMENSIONS)
    )
    spelling = (
        first_byte_vecs[data[offsets[:-1]]]
        + last_byte_vecs[data[offsets[1:] - 1]]
        + length_vecs[np.diff(offsets).clip(max=255)]
    )
    vectors = np.hstack(
        [
            context_vectors[
                _hashes_to_buckets(hash_words(words.distinct), len(context_vectors))
            ],
            spelling,
        ]
    )
    pooled = np.zeros((len(texts), n_features(context_vectors)), np.float32)
    for row, codes in zip(pooled, np.split(words.codes, words.offsets[1:-1])):
        if len(codes):
            distinct, counts = np.unique(codes, return_counts=True)
            n_repeats = np.count_nonzero(codes[1:] == codes[:-1])
            row[:-_N_TEXT_STATS] = counts / len(codes) @ vectors.take(distinct, axis=0)
            row[-_N_TEXT_STATS:] = (
                np.log1p(len(codes)),
                len(distinct) / len(codes),
                n_repeats / len(codes),
            )
    return pooled


def _hashes_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.intp) % n_buckets
