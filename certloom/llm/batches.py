"""Arrow batches of texts inside a task: cutting them to size, and working on their words with numpy.

A *ragged* array is a flat array of values with `offsets`; row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from certloom.shipping import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """The words of several texts, as a ragged array of `codes` that point into the `distinct` words."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def text_or_empty(name: str = "text") -> Column:
    """A text column in which null has become the empty text."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def slice_batches(
    batches: Iterable[pa.RecordBatch], name: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of one column, which bounds a task's memory. No text is cut."""
    for batch in batches:
        for start, end in iter_row_ranges(utf8_bytes(batch[name])[1], limit):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def iter_row_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of a ragged array's rows that hold `limit` values at most, apart from their last row."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // limit, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(offsets) - 1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts without nulls as a ragged array of bytes, which are not copied."""
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of each row of a ragged array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A ragged array as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_list(values: pa.Array) -> list:
    """Strings or bytes as Python objects, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each value of a ragged array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_rows(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a ragged array, as another."""
    taken = pa.LargeListArray.from_arrays(offsets, values).take(rows)
    return taken.values.to_numpy(), taken.offsets.to_numpy()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    offsets = parts.offsets.to_numpy().astype(np.int64)
    offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )
