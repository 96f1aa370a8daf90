"""Corpus-wide aggregations: word counts and element-wise sums of fixed-size arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, octet_length

from certloom.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    to_binary_array,
    to_python_list,
    slice_batches,
)
from certloom.shipping import register_module_by_value
from certloom.sinks.scratch import materialize

register_module_by_value(__name__)

MAX_FREQUENT_WORD_BYTES = 64
_BLOCK_SIZE = 1 << 15
_REDUCE_FAN_IN = 256


def count_words(
    texts_df: DataFrame, split_fn: Callable[[pa.Array], EncodedWords]
) -> DataFrame:
    """Return a materialized DataFrame of `word` and `count`. Counts are pre-aggregated before the shuffle."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=2 * SLICE_BYTES):
            words = split_fn(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_batch_words, "word string, count bigint"
    )
    return materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
    )


def get_top_words(counts_df: DataFrame, n_words: int) -> pa.Table:
    """Return the `n_words` most frequent words of up to 64 bytes with their counts, in descending order.

    The minimum qualifying count is computed first, so partitions don't each return `n_words` candidates.
    """
    counts_df = counts_df.filter(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    histogram = (
        counts_df.groupBy("count")
        .agg(count("*"))
        .orderBy(desc("count"))
        .limit(n_words)
        .collect()
    )
    min_count = n_candidates = 0
    for min_count, bucket_size in histogram:
        n_candidates += bucket_size
        if n_candidates >= n_words:
            break
    return (
        counts_df.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(n_words)
        .toArrow()
    )


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting arrays of length `size` element-wise.

    Executors tree-reduce the arrays block by block in a deterministic order; only the total is collected.
    """
    schema = "part int, block int, values binary"
    offsets = np.append(np.arange(0, size, _BLOCK_SIZE), size)
    block_ids = np.arange(len(offsets) - 1, dtype=np.int32)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = to_binary_array(partition_fn(batches).astype(np.float32), offsets)
        partition_ids = np.full_like(block_ids, TaskContext.get().partitionId())
        yield pa.record_batch(
            {"part": partition_ids, "block": block_ids, "values": values}
        )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        arrays = [
            np.frombuffer(values, np.float32)
            for values in to_python_list(group.sort_by("part")["values"])
        ]
        values = np.sum(arrays, axis=0, dtype=np.float64).astype(np.float32).tobytes()
        return pa.table(
            {
                "part": group["parent"][:1],
                "block": group["block"][:1],
                "values": [values],
            }
        )

    sums_df = df.mapInArrow(compute_partial_sums, schema)
    n_partials = df.rdd.getNumPartitions()
    while n_partials > 1:
        parent = floor(col("part") / _REDUCE_FAN_IN).cast("int")
        sums_df = (
            sums_df.withColumn("parent", parent)
            .groupBy("parent", "block")
            .applyInArrow(merge_partial_sums, schema)
        )
        n_partials = -(-n_partials // _REDUCE_FAN_IN)
    total = np.zeros(size, np.float32)
    for _, block_id, values in sums_df.collect():
        total[offsets[block_id] : offsets[block_id + 1]] += np.frombuffer(
            values, np.float32
        )
    return total
