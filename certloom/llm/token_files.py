"""Read and write token ids as flat binary files that a training job can memory-map.

    <path>/shard-000007.tokens     concatenated token ids of the shard's documents
    <path>/shard-000007.offsets    uint64: each document's start offset in that file, plus the final end offset
    <path>/shard-000007.doc_ids    int64: the doc_id of each document
    <path>/manifest/               Parquet, written last: one row per shard

All numbers are little-endian; token ids are uint16 if the vocabulary fits, otherwise uint32. Shards are
range-partitioned by doc_id, so reading them in order gives a single stream. A shard's `base`, its offset
in that stream, is a prefix sum of the shard sizes, so tasks can write independently.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from certloom.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
    iter_row_ranges,
    text_or_empty,
)
from certloom.llm.files import memory_map_array, write_atomic
from certloom.llm.tokenizing import DocumentEncoder
from certloom.llm.workers import WorkerSingleton
from certloom.operators.blocks import BLOCK_COLUMN, with_running_total, with_block
from certloom.operators.tuning import get_shuffle_partitions
from certloom.shipping import register_module_by_value
from certloom.sinks.paths import create_folder, exists
from certloom.sinks.scratch import materialize

register_module_by_value(__name__)

_SHARDS_SCHEMA = "shard bigint, dtype string, n_documents bigint, n_tokens bigint"


def write_token_files(
    documents_df: DataFrame, path: str, tokenizer_json: str, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the ids in doc_id order and return the manifest.

    `tokenizer_json` is the contents of a tokenizer file. Null or empty texts produce only `end_id`, and long
    texts are not truncated. Rows with duplicate doc_ids are all written, sorted by text; rows with a null doc_id
    are dropped. Empty input produces an empty manifest. Raises FileExistsError if `path` already has a manifest.
    """
    spark = documents_df.sparkSession
    if exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} holds token files already")
    uri = create_folder(spark, path)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    encoder = WorkerSingleton(spark, DocumentEncoder, tokenizer_json, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = slice_batches(batches)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        encode = encoder.get()
        doc_ids, lengths = [], []

        def iter_token_bytes() -> Iterator[bytes]:
            for batch in chain([first_batch], sliced_batches):
                ids, offsets = encode(batch["text"])
                doc_ids.append(batch["doc_id"].to_numpy().astype("<i8").tobytes())
                lengths.append(np.diff(offsets))
                yield ids.astype(dtype).tobytes()

        write_atomic(_shard_path(uri, shard, "tokens"), iter_token_bytes())
        offsets = lengths_to_offsets(np.concatenate(lengths))
        write_atomic(
            _shard_path(uri, shard, "offsets"), [offsets.astype("<u8").tobytes()]
        )
        write_atomic(_shard_path(uri, shard, "doc_ids"), doc_ids)
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "dtype": dtype,
                    "n_documents": len(offsets) - 1,
                    "n_tokens": int(offsets[-1]),
                }
            ]
        )

    valid_df = documents_df.select(col("doc_id").cast("long"), text_or_empty()).dropna(
        subset="doc_id"
    )
    sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards_df = materialize(sorted_df.mapInArrow(write_shard, _SHARDS_SCHEMA), "shards")
    cumulative_df = with_running_total(
        with_block(shards_df, "shard"), [], ["shard"], "n_tokens", "base"
    )
    cumulative_df.withColumn("base", col("base") - col("n_tokens")).drop(
        BLOCK_COLUMN
    ).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's number, token dtype, counts and `base` offset from the manifest."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, base bigint").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's doc_id, global `start` offset, `n_tokens` and `ids` (as little-endian uint32)."""
    shards_df = read_manifest(spark, path).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    uri = create_folder(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_row in batch.to_pylist():
                yield from _read_shard_documents(uri, **manifest_row)

    return shards_df.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_shard_documents(
    uri: str, shard: int, dtype: str, n_documents: int, n_tokens: int, base: int
) -> Iterator[pa.RecordBatch]:
    tokens = memory_map_array(_shard_path(uri, shard, "tokens"), dtype)
    offsets = memory_map_array(_shard_path(uri, shard, "offsets"), "<u8").astype(
        np.int64
    )
    doc_ids = memory_map_array(_shard_path(uri, shard, "doc_ids"), "<i8")
    if (len(tokens), len(offsets) - 1, len(doc_ids)) != (
        n_tokens,
        n_documents,
        n_documents,
    ):
        raise ValueError(
            f"The files of shard {shard} in {uri} do not match the manifest"
        )
    for start, end in iter_row_ranges(offsets, SLICE_BYTES // 4):
        bounds = offsets[start : end + 1]
        ids = to_binary_array(
            tokens[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": base + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids,
            }
        )


def _shard_path(uri: str, shard: int, extension: str) -> str:
    return f"{uri}/shard-{shard:06d}.{extension}"
