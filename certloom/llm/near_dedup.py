"""Near-duplicate detection: SetSketch LSH finds candidates, a likelihood test prunes them, exact Jaccard verifies them.

Documents with identical shingle sets are collapsed to one representative. Representatives that match on a
band share an LSH *bucket*. A cluster needs only enough edges to be connected, so pairs are never materialized:

1. Documents are grouped by *leader*, the smallest id in any of their buckets. Each leader group is partitioned
   into *cells* of bounded size, and linked within each. The two smallest ids of a large group are replicated
   to all its cells, so a cluster of a billion near duplicates is connected in linear time.
2. Documents that are still unlinked are compared by sketch, block against block: once within each leader group,
   and across leader groups within each bucket. Where two cells may be linked, the candidate documents are
   shuffled together and their full shingle sets compared.

Every pair that shares a bucket is therefore resolved, however large the bucket, and no task holds more than two
blocks or cells. Only step 2 is quadratic, in the members of a bucket that are not duplicates of each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from certloom.llm.batches import (
    to_binary_array,
    slice_batches,
    take_rows,
    utf8_bytes,
    text_or_empty,
)
from certloom.llm.joins import join_salted, filter_kept_documents
from certloom.llm.setsketch import JointEstimate, choose_bands, build_sketches
from certloom.llm.shingles import hash_shingles, encode_shingles
from certloom.operators.graphs import connected_components
from certloom.operators.joins import broadcast_if_small
from certloom.operators.tuning import get_shuffle_partitions
from certloom.shipping import register_module_by_value
from certloom.sinks.scratch import materialize

register_module_by_value(__name__)

CELL_BYTES = 2 << 20
BLOCK_SKETCHES = 512
# Per-document overhead added to the text size when sizing cells. This also bounds the documents per cell.
_BYTES_PER_DOCUMENT = 4096
_PAIRS_PER_STEP = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents are linked if their `shingle_words`-word shingles have Jaccard similarity of at least `percent`.

    `miss_rate` is the probability that a pair exactly at the threshold shares no LSH band. More similar pairs
    are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is not a usable similarity")

    @property
    def bands(self) -> tuple[int, int]:
        """The number of LSH bands and the number of registers per band."""
        return choose_bands(self.percent / 100, self.miss_rate)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    cell_bytes: int = CELL_BYTES,
    block_sketches: int = BLOCK_SKETCHES,
) -> DataFrame:
    """Return each row's doc_id, `n_shingles`, `component_id` (smallest id in its connected component) and `kept` flag.

    A text that is null or has no words has no shingles and matches nothing; long texts are not truncated.
    Rows with a null doc_id are dropped, and every other row produces an output row. Rows that share a doc_id
    get the same component, determined by the edges of all their texts. Empty input gives an empty result.
    `cell_bytes` and `block_sketches` bound task memory and do not affect the result.
    """
    texts = documents.select(col("doc_id").cast("long"), text_or_empty()).dropna(
        subset="doc_id"
    )
    sketches = materialize(sketch_documents(texts, similarity), "sketches")
    with_shingles = sketches.filter("n_shingles > 0")
    by_set = with_shingles.groupBy("set_digest", "n_shingles", "registers")
    sets = materialize(
        by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("size")), "sets"
    )
    duplicate_sets = sets.filter("size > 1").select(
        "set_digest", "size", col("doc_id").alias("representative")
    )
    exact_edges = join_salted(with_shingles, duplicate_sets, "set_digest").select(
        "doc_id", "representative"
    )

    members = _assign_lsh_buckets(sets, similarity)
    candidates = _get_candidates(members, sets, texts)
    cell_edges = materialize(
        _link_similar_documents(
            _partition_into_cells(candidates, cell_bytes), ["cell"], similarity
        ),
        "cells",
    )
    assignments = cell_edges.filter(~col("is_guest")).select(
        "doc_id", "leader", "cell", col("linked_to").alias("label")
    )
    cross_candidates = _find_cross_cell_candidates(
        members, assignments, candidates, similarity, block_sketches
    )
    cross_candidates = cross_candidates.join(candidates, "doc_id").withColumns(
        {"side": col("cell"), "is_guest": lit(False)}
    )
    cross_edges = _link_similar_documents(
        cross_candidates, ["one_cell", "other_cell"], similarity
    )

    edges = (
        cell_edges.union(cross_edges).select("label", "linked_to").union(exact_edges)
    )
    components = connected_components(edges.toDF("node", "neighbour")).toDF(
        "doc_id", "component"
    )
    component = coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each cluster, with all its columns. Duplicate rows are kept once."""
    return filter_kept_documents(documents, find_near_duplicates(documents, similarity))


def sketch_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute `n_shingles`, a 128-bit `set_digest` and uint16 `registers` from non-null doc_id and text columns."""
    n_bands, band_width = similarity.bands

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=1 << 20):
            hashes, offsets = hash_shingles(batch["text"], similarity.shingle_words)
            registers = build_sketches(hashes, offsets, n_bands * band_width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "set_digest": [
                        xxhash.xxh3_128_digest(doc_hashes)
                        for doc_hashes in np.split(hashes, offsets[1:-1])
                    ],
                    "registers": to_binary_array(
                        registers.ravel(),
                        np.arange(len(batch) + 1) * registers.shape[1],
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, set_digest binary, registers binary",
    )


def _assign_lsh_buckets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Materialize bucket, doc_id and `leader` (the bucket's smallest id) for buckets with at least two members."""
    n_bands, band_width = similarity.bands
    bands = [
        substring("registers", 1 + 2 * band_width * i, 2 * band_width)
        for i in range(n_bands)
    ]
    buckets = array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))
    banded = sets.select("doc_id", explode(buckets).alias("bucket"))
    bucket_stats = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    members = join_salted(
        banded, materialize(bucket_stats.filter("size > 1"), "buckets"), "bucket"
    )
    return materialize(members.drop("size"), "members")


def _get_candidates(members: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the sketch, text and smallest leader of each document that shares a bucket."""
    doc_leaders = materialize(
        members.groupBy("doc_id").agg(F.min("leader").alias("leader")), "followers"
    )
    candidates = texts.join(broadcast_if_small(doc_leaders), "doc_id")
    candidates = candidates.join(
        sets.select("doc_id", "n_shingles", "registers").hint("merge"), "doc_id"
    ).distinct()
    return materialize(
        candidates.withColumn("weight", octet_length("text") + _BYTES_PER_DOCUMENT),
        "contenders",
    )


def _partition_into_cells(candidates: DataFrame, cell_bytes: int) -> DataFrame:
    doc_id, leader = col("doc_id"), col("leader")
    leader_groups = candidates.groupBy(leader).agg(
        count("*").alias("size"),
        least(ceil(F.sum("weight") / cell_bytes), count("*")).alias("n_cells"),
        F.min(when(doc_id != leader, doc_id)).alias("deputy"),
    )
    large_groups = materialize(leader_groups.filter("n_cells > 1"), "followings")
    primary_rows = join_salted(candidates, large_groups, "leader", "left").withColumns(
        {
            "number": pmod(xxhash64(doc_id), coalesce("n_cells", lit(1))),
            "is_guest": lit(False),
        }
    )
    replicas = (
        large_groups.withColumn("doc_id", explode(array(leader, "deputy")))
        .join(candidates.drop("leader"), "doc_id")
        .withColumn("number", explode(sequence(lit(0), col("n_cells") - 1)))
        .withColumn("is_guest", lit(True))
    )
    cell = xxhash64(leader, "number")
    return primary_rows.unionByName(replicas).withColumns(
        {"cell": cell, "label": doc_id, "side": doc_id}
    )


def _find_cross_cell_candidates(
    members: DataFrame,
    assignments: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_sketches: int,
) -> DataFrame:
    """Pair each document with every other cell where its sketch suggests a match that is not linked yet.

    Each leader group is treated as an additional bucket. Documents with the same `party` need no comparison:
    in a leader group they share a label and are already linked, and in an LSH bucket they share a leader.
    Blocks of the largest `party` are therefore compared only with the other blocks, which are numbered first.
    """
    bucket_rows = (
        members.drop("leader")
        .join(assignments, "doc_id")
        .withColumn("party", col("leader"))
    )
    labelled = bucket_rows.unionByName(
        assignments.withColumns({"bucket": xxhash64("leader"), "party": col("label")})
    )
    party_stats = labelled.groupBy("bucket", "party").agg(
        count("*").alias("size"),
        F.min("cell").alias("least_cell"),
        F.max("cell").alias("greatest_cell"),
    )
    bucket_stats = party_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        max_by("party", "size").alias("largest_party"),
        ceil(F.max("size") / block_sketches).alias("common_blocks"),
        ceil((F.sum("size") - F.max("size")) / block_sketches).alias("other_blocks"),
        (F.min("least_cell") < F.max("greatest_cell")).alias("spans_cells"),
    )
    unresolved_buckets = materialize(
        bucket_stats.filter("spans_cells AND other_blocks > 0"), "unsettled"
    )

    row_hash = xxhash64("doc_id", "bucket")
    common_blocks = col("common_blocks")
    other_blocks = col("other_blocks")
    is_largest = col("party") == col("largest_party")
    block = when(is_largest, other_blocks + pmod(row_hash, common_blocks)).otherwise(
        pmod(row_hash, other_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_largest, other_blocks).otherwise(other_blocks + common_blocks) - 1,
    )
    tiles = (
        join_salted(labelled, unresolved_buckets, "bucket")
        .join(candidates.select("doc_id", "n_shingles", "registers"), "doc_id")
        .withColumn("block", block)
        .withColumn("partner", explode(partner_blocks))
        .withColumn(
            "tile",
            xxhash64("bucket", least("block", "partner"), greatest("block", "partner")),
        )
        .select(
            "tile",
            "block",
            "partner",
            "party",
            "doc_id",
            "cell",
            "label",
            "n_shingles",
            "registers",
        )
    )
    schema = (
        "one_cell bigint, other_cell bigint, doc_id bigint, cell bigint, label bigint"
    )
    return _apply_per_tile(
        tiles, ["tile"], lambda tile: _find_tile_candidates(tile, similarity), schema
    ).distinct()


def _link_similar_documents(
    df: DataFrame, tile_keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Add `linked_to`, the smallest label connected to each row in its tile. Rows sharing a `side` are not compared."""
    passthrough_cols = ["doc_id", "leader", "cell", "is_guest", "label"]
    schema = "doc_id bigint, leader bigint, cell bigint, is_guest boolean, label bigint, linked_to bigint"

    def link_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("label")
        return group.select(passthrough_cols).append_column(
            "linked_to", pa.array(_link_tile(group, similarity))
        )

    df = df.select(
        *dict.fromkeys([*tile_keys, *passthrough_cols]),
        "side",
        "n_shingles",
        "registers",
        "text",
    )
    return _apply_per_tile(df, tile_keys, link_group, schema)


def _apply_per_tile(
    df: DataFrame, tile_keys: list[str], func, schema: str
) -> DataFrame:
    """Apply `func` to each tile. Tiles are compute-heavy for their size, so repartition to prevent AQE coalescing."""
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(func, schema)
    )


def _find_tile_candidates(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    doc_ids, cells, labels, parties, blocks, partner_blocks = (
        tile[name].to_numpy()
        for name in ("doc_id", "cell", "label", "party", "block", "partner")
    )
    pair_mask = (
        (blocks[:, None] == partner_blocks)
        & (cells[:, None] < cells)
        & (parties[:, None] != parties)
    )
    left, right = _Sketches(tile, similarity).plausible(*np.nonzero(pair_mask))
    distinct_cells, cell_indices = np.unique(cells, return_inverse=True)
    is_candidate = np.zeros((len(tile), len(distinct_cells)), bool)
    is_candidate[left, cell_indices[right]] = is_candidate[
        right, cell_indices[left]
    ] = True
    rows, target_indices = np.nonzero(is_candidate)
    left_cell, right_cell = np.sort(
        [cells[rows], distinct_cells[target_indices]], axis=0
    )
    columns = [left_cell, right_cell, doc_ids[rows], cells[rows], labels[rows]]
    return pa.table(columns, ["one_cell", "other_cell", "doc_id", "cell", "label"])


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Compare each row with the later rows it is not yet linked to, and merge the labels of matching rows."""
    labels = tile["label"].to_numpy().copy()
    sides = tile["side"].to_numpy()
    sketches = _Sketches(tile, similarity)
    shingles = None
    for row in range(len(tile) - 1):
        candidates = row + np.flatnonzero(
            (labels[row:] != labels[row]) & (sides[row:] != sides[row])
        )
        _, candidates = sketches.plausible(np.full_like(candidates, row), candidates)
        if len(candidates):
            shingles = shingles or _ShingleSets(
                tile["text"].combine_chunks(), similarity
            )
            labels_to_merge = labels[np.append(shingles.linked(row, candidates), row)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


class _Sketches:
    """The sketches of a tile's rows."""

    def __init__(self, tile: pa.Table, similarity: SimilarityConfig):
        self.registers = (
            utf8_bytes(tile["registers"].combine_chunks())[0]
            .view("<u2")
            .reshape(len(tile), -1)
        )
        self.sizes = tile["n_shingles"].to_numpy()
        self.percent = similarity.percent

    def plausible(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that may reach the similarity threshold, based on their set sizes and sketches."""
        sizes = self.sizes[left], self.sizes[right]
        keep_mask = 100 * np.minimum(*sizes) >= self.percent * np.maximum(*sizes)
        size_matches = np.flatnonzero(keep_mask)
        for start in range(0, len(size_matches), _PAIRS_PER_STEP):
            pairs = size_matches[start : start + _PAIRS_PER_STEP]
            a, b = left[pairs], right[pairs]
            estimate = JointEstimate(
                self.registers[a], self.registers[b], self.sizes[a], self.sizes[b]
            )
            keep_mask[pairs] = estimate.may_reach(self.percent / 100)
        return left[keep_mask], right[keep_mask]


class _ShingleSets:
    """The full shingle sets of a tile's rows."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        self.shingles, self.offsets = encode_shingles(texts, similarity.shingle_words)
        self.is_shared = np.zeros(self.shingles.max(initial=0) + 1, bool)
        self.percent = similarity.percent

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to `row` meets the threshold."""
        row_shingles = self.shingles[self.offsets[row] : self.offsets[row + 1]]
        candidate_shingles, offsets = take_rows(self.shingles, self.offsets, candidates)
        self.is_shared[row_shingles] = True
        overlap = np.diff(
            np.searchsorted(np.flatnonzero(self.is_shared[candidate_shingles]), offsets)
        )
        self.is_shared[row_shingles] = False
        return candidates[
            (overlap > 0)
            & (
                100 * overlap
                >= self.percent * (len(row_shingles) + np.diff(offsets) - overlap)
            )
        ]
