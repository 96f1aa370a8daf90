"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition sorts its digests into *runs* with one entry per digest, holding its minimum doc_id and
row count. Runs are assigned to 2^k *nodes*. In each round, nodes whose IDs differ in the next few bits
exchange runs: each receives its slice of the digest range from all of them and merges those runs into
one. Each range is therefore reduced along its own binomial tree, and no node ever holds more than its
share of the corpus. A text with a billion duplicates takes only one entry per run from the start.

Each entry also carries a second, independent *checksum* of the text. At every level, entries are merged
under the smaller doc_id only if both digest and checksum match.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from certloom.llm.batches import to_binary_array, utf8_bytes, text_or_empty
from certloom.llm.joins import join_salted, filter_kept_documents
from certloom.operators.joins import broadcast_if_small
from certloom.operators.tuning import get_shuffle_partitions
from certloom.shipping import register_module_by_value
from certloom.sinks.scratch import materialize

register_module_by_value(__name__)

RUN_ENTRIES = 1 << 19
_DIGEST_BYTES = 32
_KEY_BYTES = _DIGEST_BYTES + 8
_ENTRY_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("keep_id", "<i8"), ("size", "<i8")]
)
_RUNS_SCHEMA = "node bigint, run binary"


def find_exact_duplicates(
    documents: DataFrame, *, bits_per_round: int = 3, compare_texts: bool = True
) -> DataFrame:
    """Group identical texts and return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are hashed and compared after collapsing consecutive ASCII whitespace to a single space.
    `keep_id` is the smallest doc_id in the group. Each round merges 2^`bits_per_round` runs into one.
    If `compare_texts` is set, duplicates are verified byte by byte, which reads the texts a second time
    and raises an error if two different texts have the same digest and checksum.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows are each counted and
    get the same result. Rows with a null doc_id are dropped, and empty input yields an empty result.
    """
    raw_df = documents.select(col("doc_id").cast("long"), text_or_empty()).dropna(
        subset="doc_id"
    )
    keys = materialize(
        _normalize_texts(raw_df).select("doc_id", _dedup_key(col("text")).alias("key")),
        "digests",
    )
    duplicates = materialize(_tree_merge_keys(keys, bits_per_round), "copies")
    keep_id = coalesce("keep_id", "doc_id")
    decisions = join_salted(keys, duplicates, "key", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex(substring("key", 1, _DIGEST_BYTES))).alias("text_sha256"),
    )
    if compare_texts:
        decisions = materialize(decisions, "decisions")
        _check_hash_collisions(
            raw_df, decisions.filter("group_size > 1").select("doc_id")
        )
    return decisions


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the full row with the smallest doc_id for each text. Texts sharing a doc_id are handled independently."""
    # A nullable digest would make Spark evaluate it twice for the join, once just to filter out nulls.
    digest = coalesce(_digest(_collapse_whitespace(text_or_empty())), lit(""))
    return filter_kept_documents(
        documents, find_exact_duplicates(documents), text_sha256=digest
    )


def _normalize_texts(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", _collapse_whitespace(col("text")))


def _collapse_whitespace(text: Column) -> Column:
    """Collapse whitespace to one space. The pattern skips single spaces, which would be nearly all the matches."""
    return regexp_replace(text, r"\s(?:\s+|(?<! ))", " ")


def _digest(text: Column) -> Column:
    return sha2(text, 256)


def _witness(text: Column) -> Column:
    return lpad(F.hex(xxhash64(text)), 16, "0")


def _dedup_key(text: Column) -> Column:
    return unhex(concat(_digest(text), _witness(text)))


def _check_hash_collisions(raw_df: DataFrame, duplicate_ids: DataFrame) -> None:
    texts = (
        _normalize_texts(
            raw_df.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
        )
        .select("text")
        .distinct()
    )
    for key, _ in (
        texts.groupBy(_dedup_key(col("text"))).count().filter("count > 1").take(1)
    ):
        raise RuntimeError(f"Different texts share the digest and witness {key.hex()}")


def _tree_merge_keys(keys: DataFrame, bits_per_round: int) -> DataFrame:
    """Return the `key`, `keep_id` and `size` of each text that occurs more than once."""
    min_nodes = max(
        -(-keys.count() // RUN_ENTRIES), get_shuffle_partitions(keys.sparkSession), 2
    )
    node_bits = (min_nodes - 1).bit_length()
    first_bits, *later_bits = [
        *range(bits_per_round, node_bits, bits_per_round),
        node_bits,
    ]

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            entries = np.ones(len(batch), _ENTRY_DTYPE)
            entries["key"] = utf8_bytes(batch["key"])[0].view(_ENTRY_DTYPE["key"])
            entries["keep_id"] = batch["doc_id"].to_numpy()
            node = xxhash.xxh3_64_intdigest(
                b"%d/%d" % (TaskContext.get().partitionId(), batch_index)
            ) % (1 << node_bits)
            yield from _partition_run(
                _merge_sorted_runs(entries), node, node_bits, first_bits
            ).to_batches()

    def make_merge_step(prefix_bits: int) -> Callable[[pa.Table], pa.Table]:
        return lambda runs: _partition_run(
            _merge_sorted_runs(_decode_runs(runs)),
            runs["node"][0].as_py(),
            node_bits,
            prefix_bits,
        )

    runs = keys.mapInArrow(build_leaf_runs, _RUNS_SCHEMA)
    for prefix_bits in later_bits:
        runs = runs.groupBy("node").applyInArrow(
            make_merge_step(prefix_bits), _RUNS_SCHEMA
        )
    return runs.groupBy("node").applyInArrow(
        _find_duplicate_keys, "key binary, keep_id bigint, size bigint"
    )


def _decode_runs(runs: pa.Table) -> np.ndarray:
    return utf8_bytes(runs["run"].combine_chunks())[0].view(_ENTRY_DTYPE)


def _merge_sorted_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one entry per key. The stable sort is Timsort, which detects and merges the runs."""
    entries = entries[np.argsort(entries["key"], kind="stable")]
    starts = np.flatnonzero(np.append(True, entries["key"][1:] != entries["key"][:-1]))
    run = entries[starts]
    run["keep_id"] = np.minimum.reduceat(entries["keep_id"], starts)
    run["size"] = np.add.reduceat(entries["size"], starts)
    return run


def _partition_run(
    run: np.ndarray, node: int, node_bits: int, prefix_bits: int
) -> pa.Table:
    """Partition a run by target node, found by replacing the node ID's leading bits with the digest prefix."""
    key_prefixes = run["key"].astype("S8").view(">u8") >> np.uint64(64 - prefix_bits)
    prefixes, starts = np.unique(key_prefixes.astype(np.int64), return_index=True)
    suffix_bits = node_bits - prefix_bits
    target_nodes = prefixes << suffix_bits | node % (1 << suffix_bits)
    return pa.table(
        {
            "node": target_nodes,
            "run": [part.tobytes() for part in np.split(run, starts[1:])],
        }
    )


def _find_duplicate_keys(runs: pa.Table) -> pa.Table:
    run = _merge_sorted_runs(_decode_runs(runs))
    run = run[run["size"] > 1]
    keys = to_binary_array(run["key"].copy(), np.arange(len(run) + 1))
    return pa.table(
        {"key": keys, "keep_id": run["keep_id"].copy(), "size": run["size"].copy()}
    )
