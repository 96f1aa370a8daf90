"""Best-fit bin packing of documents into training sequences, in bulk-synchronous rounds.

Each round range-sorts the pending *pieces* and the *gaps* (free space in sequences) by descending size, then
matches them as a sequential sweep would: a gap is pushed onto a stack, and a piece pops the top one, which
is the smallest free gap it fits in. When pieces compete for a gap, the one with the lower rank gets it.
A gap that is guaranteed to fit several pieces is pushed several times.

The sweep is distributed. Prefix sums over the counts per partition and size give every row its *level*
in the stack, and within a level each piece directly follows its gap. Only those counts, at most two per
size and one per partition, are collected to the driver. The largest unmatched pieces open new sequences,
and the gaps are then updated. All pieces are placed after at most log2(capacity) + 2 rounds.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    inline,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    sort_array,
    struct,
    when,
)

from certloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
    text_or_empty,
)
from certloom.llm.tokenizing import DocumentEncoder
from certloom.llm.workers import WorkerSingleton
from certloom.shipping import register_module_by_value
from certloom.sinks.scratch import materialize

register_module_by_value(__name__)

SEQUENCE_TOKENS = 2048

# Row kinds carried between rounds. A sequence and its gap are identified by the id of its first piece.
_GAP, _WAITING, _PLACED = range(3)
_SEGMENT_KEYS = ["part", "size", "kind"]
# monotonically_increasing_id stores the partition id above this many bits.
_ROW_BITS = 33


def split_into_pieces(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it is longer than `capacity`.

    Returns doc_id, a 0-based `piece` index, its `start` in the document, its `length`, and its token `ids` as
    little-endian uint32. Only a document's first piece can be shorter than `capacity`. A null or empty text
    gives one piece containing only `end_id`. Every row is processed, including duplicates and null doc_ids.
    """
    encoder = WorkerSingleton(
        documents.sparkSession, DocumentEncoder, tokenizer, end_id
    )
    texts = documents.select("doc_id", text_or_empty())

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, offsets = encoder.get()(batch["text"])
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            row_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(piece_offsets[-1])
            pieces_after = piece_offsets[row_indices + 1] - 1 - piece_indices
            bounds = np.append(0, offsets[row_indices + 1] - capacity * pieces_after)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": (piece_indices - piece_offsets[row_indices]).astype(
                        np.int32
                    ),
                    "start": bounds[:-1] - offsets[row_indices],
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids.astype("<u4"), bounds),
                }
            )

    return texts.mapInArrow(
        tokenize_and_split,
        f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` based on its `length`. Pieces are contiguous from offset 0.

    Existing columns with those two names are replaced. All others are preserved, but not shuffled in the
    rounds. Duplicate rows are packed like any others, and pieces of equal length are packed in input order.
    A length that is null or outside 1 to `capacity` raises an error. Empty input gives an empty result.
    """
    length_error = raise_error(lit(f"Each piece needs a length from 1 to {capacity}"))
    size = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(length_error)
        .cast("long")
    )
    indexed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        size.alias("size"),
        monotonically_increasing_id().alias("id"),
    )
    indexed = materialize(indexed, "pieces")
    state = _initialize_sequences(indexed, capacity)
    placements = []
    while True:
        state = _range_partition_and_sort(state)
        placements.append(
            state.where(col("kind") == _PLACED).select("id", "sequence_id", "offset")
        )
        state = state.where(col("kind") != _PLACED).drop("sequence_id", "offset")
        segments = state.groupBy(_SEGMENT_KEYS).agg(
            F.min("position").alias("first"), count("*").alias("rows")
        )
        segments = segments.toArrow().sort_by("first").to_pandas()
        if not (segments["kind"] == _WAITING).any():
            break
        plan = pa.Table.from_pandas(
            plan_sweep(segments, capacity), preserve_index=False
        )
        state = _run_packing_round(
            state.join(
                broadcast(state.sparkSession.createDataFrame(plan)), _SEGMENT_KEYS
            ),
            capacity,
        )
    return indexed.join(reduce(DataFrame.union, placements), "id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's token `ids`, with the `doc_ids` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_tokens: concat(acc, piece_tokens)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def plan_sweep(segments: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Plan a sweep using prefix sums over the sorted *segments*, each a partition's rows of one size and kind.

    Adds the number of `slots` per gap, the stack `depth` at the start of the segment, and `floor`, the minimum
    depth afterwards. Also plans for pieces that reach an empty stack: `room` of them go into `new_sequence`
    and the rest into subsequent sequences, or all are deferred to the next round if `new_sequence` is -1.
    """
    size = segments["size"]
    row_counts = segments["rows"]
    is_gap = segments["kind"] == _GAP
    max_piece_size = size.mask(is_gap).bfill()
    slots = (size // max_piece_size).where(is_gap).fillna(0).astype("int64")
    net_slots = (row_counts * slots).where(is_gap, -row_counts).cumsum()
    depth_after = net_slots - net_slots.cummin().clip(upper=0)
    plan = segments.assign(
        slots=slots,
        depth=depth_after.shift(fill_value=0),
        floor=depth_after[::-1].cummin(),
    )

    # Defer much smaller pieces so they can fill gaps in the sequences opened by the largest. The more of those fit
    # in a sequence, the less space can be wasted, so the size range that opens sequences widens to a factor of two.
    pieces_per_sequence = capacity // size[~is_gap].max()
    in_size_range = size > capacity // max(
        pieces_per_sequence + 1, 2 * pieces_per_sequence - 2
    )
    overflow = plan[~is_gap & in_size_range & (row_counts > plan["depth"])]
    plan[["new_sequence", "room"]] = -1
    sequence = free_tokens = 0
    for index, length, n_unmatched in zip(
        overflow.index, overflow["size"], overflow["rows"] - overflow["depth"]
    ):
        free_slots = free_tokens // length
        plan.loc[index, ["new_sequence", "room"]] = sequence, free_slots
        if n_unmatched <= free_slots:
            free_tokens -= n_unmatched * length
        else:
            n_filled, last_slot = divmod(
                n_unmatched - free_slots - 1, capacity // length
            )
            sequence = sequence + n_filled + 1
            free_tokens = capacity - (last_slot + 1) * length
    return plan[~is_gap | (slots > 0)]


def _packing_struct(
    kind: int,
    size: Column,
    row_id: Column,
    sequence_id: Column | None = None,
    offset: Column | None = None,
) -> Column:
    fields = {
        "kind": kind,
        "size": size,
        "id": row_id,
        "sequence_id": sequence_id,
        "offset": offset,
    }
    return struct(
        *(lit(value).cast("long").alias(name) for name, value in fields.items())
    )


def _explode_nonempty_rows(df: DataFrame, *structs: Column) -> DataFrame:
    return df.select(inline(array(*structs))).where(col("size") > 0)


def _initialize_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Open a sequence for each piece larger than half the capacity, since no two of them fit together."""
    size, row_id = col("size"), col("id")
    is_large = 2 * size > capacity
    piece = when(
        is_large, _packing_struct(_PLACED, size, row_id, row_id, lit(0))
    ).otherwise(_packing_struct(_WAITING, size, row_id))
    return _explode_nonempty_rows(
        pieces, piece, when(is_large, _packing_struct(_GAP, capacity - size, row_id))
    )


def _range_partition_and_sort(df: DataFrame) -> DataFrame:
    """Range-partition and sort by descending size. The sort key includes the id to avoid skew on very common sizes."""
    sort_keys = [desc("size"), "kind", "id"]
    df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    df = materialize(
        df.withColumn("position", monotonically_increasing_id()), "packing"
    )
    return df.withColumn("part", shiftright("position", _ROW_BITS))


def _run_packing_round(state: DataFrame, capacity: int) -> DataFrame:
    """Pack gaps and pieces joined to their segment's plan. Return placed pieces, remaining gaps and pending pieces."""
    state = state.withColumn("rank", col("position") - col("first"))
    gaps, pieces = (state.where(col("kind") == kind) for kind in (_GAP, _WAITING))
    unmatched = pieces.where("rank >= depth")
    assignments = _match_pieces_to_gaps(gaps, pieces.where("rank < depth")).union(
        _open_sequences(unmatched.where("new_sequence >= 0"), capacity)
    )
    pending = _explode_nonempty_rows(
        unmatched.where("new_sequence < 0"),
        _packing_struct(_WAITING, col("size"), col("id")),
    )
    return _fill_gaps(gaps, assignments, capacity).union(pending)


def _match_pieces_to_gaps(gaps: DataFrame, pieces: DataFrame) -> DataFrame:
    """Assign each piece the sequence of the preceding gap on its stack level. A level has at most two rows per size."""
    base_level = col("depth") + col("rank") * col("slots")
    min_level = greatest(base_level, col("floor")) + 1
    max_level = base_level + col("slots")
    slots = gaps.where(min_level <= max_level).withColumn(
        "level", explode(F.sequence(min_level, max_level))
    )
    levels = slots.unionByName(pieces.withColumn("level", col("depth") - col("rank")))
    levels = levels.withColumn(
        "sequence", lag("id").over(Window.partitionBy("level").orderBy("position"))
    )
    return levels.where(col("kind") == _WAITING).select(
        "sequence", "position", "size", "id"
    )


def _open_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign pieces to new sequences with temporary negative ids. A segment first fills the last sequence opened."""
    overflow_rank = col("rank") - col("depth") - col("room")
    increment = when(
        overflow_rank >= 0, floor(overflow_rank / floor(capacity / col("size"))) + 1
    ).otherwise(0)
    return pieces.select(
        (-1 - col("new_sequence") - increment).alias("sequence"),
        "position",
        "size",
        "id",
    )


def _fill_gaps(gaps: DataFrame, assignments: DataFrame, capacity: int) -> DataFrame:
    """Append the assigned pieces to their sequences, and emit each sequence's remaining capacity as its new gap."""
    size, row_id = col("size"), col("id")
    contents = assignments.union(
        gaps.select(row_id, "position", capacity - size, lit(None))
    )
    window = Window.partitionBy("sequence").orderBy("position")
    contents = contents.withColumns(
        {
            "end": F.sum(size).over(window),
            "is_last": lead(size).over(window).isNull(),
            "sequence": when(col("sequence") < 0, first(row_id).over(window)).otherwise(
                col("sequence")
            ),
        }
    )
    placed = when(
        row_id.isNotNull(),
        _packing_struct(_PLACED, size, row_id, col("sequence"), col("end") - size),
    )
    gap = when(
        col("is_last"), _packing_struct(_GAP, capacity - col("end"), col("sequence"))
    )
    return _explode_nonempty_rows(contents, placed, gap)
