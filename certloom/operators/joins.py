"""Skew-resistant joins of a large table to a lookup table (`facts`) with one row per sheet, snapshot or bucket."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from certloom.operators.blocks import BLOCK_COLUMN, IS_SPLIT_COLUMN, with_block
from certloom.operators.tuning import get_shuffle_partitions
from certloom.sinks.scratch import checkpoint

BROADCAST_ROWS_SETTING = "spark.certloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000
_BYTES_PER_ROW = 128
_UNBOUNDED_TYPES = ("string", "binary", "array", "map", "struct")

# Salts are hashed to partitions, so an even distribution requires many salts per partition.
_SALTS_PER_PARTITION = 16


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether a table's row count and variable-length data size are within the broadcast limits."""
    max_rows = int(
        lookup_df.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
    )
    variable_length_cols = [
        name for name, dtype in lookup_df.dtypes if dtype.startswith(_UNBOUNDED_TYPES)
    ]
    row_bytes = octet_length(
        concat_ws(
            "", *(lookup_df[name].cast("string") for name in variable_length_cols)
        )
    )
    row_count, total_bytes = lookup_df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count <= max_rows and (total_bytes or 0) <= max_rows * _BYTES_PER_ROW


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Measure a lookup table and hint a broadcast join if it is small enough, otherwise a sort-merge join."""
    return lookup_df.hint("broadcast" if is_broadcastable(lookup_df) else "merge")


def join_facts(
    rows: DataFrame,
    facts: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Inner, left or semi join a narrow `facts` table, broadcasting it if small and joining by block otherwise.

    If `rows` has no row_idx, set `salt_by` to columns that distinguish rows with the same join key.
    """
    return join_stored_facts(rows, checkpoint(facts), join_keys, how, salt_by)


def join_stored_facts(
    rows: DataFrame,
    facts: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Like `join_facts` without the checkpoint, for when `facts` is a table scan and cheap to read twice."""
    if is_broadcastable(facts):
        return rows.join(broadcast(facts), list(join_keys), how)
    if salt_by:
        num_salts = get_shuffle_partitions(rows.sparkSession) * _SALTS_PER_PARTITION
        salted_df = rows.withColumn(
            BLOCK_COLUMN, pmod(xxhash64(*salt_by), lit(num_salts))
        )
    else:
        salted_df = with_block(rows)
    return join_by_block(salted_df, facts, join_keys, how).drop(
        BLOCK_COLUMN, IS_SPLIT_COLUMN
    )


def join_by_block(
    rows: DataFrame,
    facts: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    blocks_of: DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Join on `join_keys` and block, adding an `is_split` flag for groups that extend beyond block 0.

    The block ID acts as a salt. `facts` is replicated only for blocks that exist, so large groups are
    spread over many tasks with no overhead for small ones. The output has the partitioning that the
    operators in `blocks` need. `blocks_of` optionally supplies a cheaper DataFrame containing all blocks.
    Uses a shuffle hash join to avoid sorting `rows`, or a sort-merge join, which can spill, if `wide` is set.
    """
    split_group_blocks = (
        (rows if blocks_of is None else blocks_of)
        .filter(col(BLOCK_COLUMN) != 0)
        .select(*join_keys, explode(array(lit(0), BLOCK_COLUMN)).alias(BLOCK_COLUMN))
        .distinct()
    )
    facts_per_block = (
        facts.join(split_group_blocks, list(join_keys), "left")
        .withColumn(IS_SPLIT_COLUMN, col(BLOCK_COLUMN).isNotNull())
        .fillna({BLOCK_COLUMN: 0})
    )
    # Without a hint, Spark would broadcast `rows` whenever its compressed file size looks small.
    return rows.join(
        facts_per_block.hint("merge" if wide else "shuffle_hash"),
        [*join_keys, BLOCK_COLUMN],
        how,
    )
