"""Skew-resistant window operations over ordered groups of any size.

A window partitioned by sheet, snapshot or function sends each group to a single task, and one
group may hold a third of a table. These operators split each group into *blocks* of contiguous
rows, apply the window per block, and combine the results using one summary row per block. The
output matches that of a regular window.

The input must have a `block` column that is non-decreasing in the group's sort order. `with_block` derives
it from a row position without a shuffle; `with_balanced_blocks` computes it for any other ordering.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    when,
)

from certloom.functions.numbers import floor_div
from certloom.sinks.scratch import checkpoint, materialize

BLOCK_COLUMN = "block"
# Optional flag for groups that extend beyond block 0. When present, only those groups are combined across blocks.
IS_SPLIT_COLUMN = "is_split"

BLOCK_ROWS_CONF_KEY = "spark.certloom.blockRows"
DEFAULT_BLOCK_ROWS = 8192


def get_block_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per block."""
    return int(spark.conf.get(BLOCK_ROWS_CONF_KEY, str(DEFAULT_BLOCK_ROWS)))


def with_block(rows: DataFrame, position: Column | str = "row_idx") -> DataFrame:
    """Add a block ID derived from each row's position in its group. Positions may have gaps."""
    return rows.withColumn(
        BLOCK_COLUMN, floor_div(position, get_block_rows(rows.sparkSession))
    )


def with_balanced_blocks(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks, for orderings without positions such as time or rank.

    Spark samples the data to choose boundaries, so a burst at one instant splits as well as a long time range.
    The result is checkpointed because recomputing it could produce different boundaries.
    """
    return checkpoint(
        rows.repartitionByRange(*group, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
    )


def with_previous_non_null(
    rows: DataFrame, group: Sequence[str], order: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in `values` with its last non-null value among the group's preceding rows."""
    split_rows = (
        rows.filter(IS_SPLIT_COLUMN) if IS_SPLIT_COLUMN in rows.columns else rows
    )
    last_per_block = split_rows.groupBy(*group, BLOCK_COLUMN).agg(
        *(
            max_by(value, when(value.isNotNull(), col(order))).alias(name)
            for name, value in values.items()
        )
    )
    preceding_blocks = _preceding_rows(Window.partitionBy(*group).orderBy(BLOCK_COLUMN))
    carry_cols = {
        f"_carried_{name}": last(name, ignorenulls=True).over(preceding_blocks)
        for name in values
    }
    carry_df = (
        last_per_block.withColumns(carry_cols)
        .select(*group, BLOCK_COLUMN, *carry_cols)
        .dropna("all", subset=list(carry_cols))
    )

    preceding_rows = _preceding_rows(
        Window.partitionBy(*group, BLOCK_COLUMN).orderBy(order)
    )
    previous_in_block = {
        name: last(value, ignorenulls=True).over(preceding_rows)
        for name, value in values.items()
    }
    return (
        rows.withColumns(previous_in_block)
        .join(carry_df, [*group, BLOCK_COLUMN], "left")
        .withColumns({name: coalesce(name, f"_carried_{name}") for name in values})
        .drop(*carry_cols)
    )


def with_running_total(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amount: Column | str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row."""
    running_window = (
        Window.partitionBy(*group, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _add_offsets(
        rows.withColumn(name, F.sum(amount).over(running_window)),
        _compute_block_offsets(rows, group, amount),
        name,
    )


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group."""
    return with_running_total(rows, group, order, lit(1), name)


def store_numbered(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Like `with_row_number`, but materialize an expensive input once. The result needs no further shuffle."""
    block_row_number = (
        row_number()
        .over(Window.partitionBy(*group, BLOCK_COLUMN).orderBy(*order))
        .cast("long")
    )
    numbered_df = materialize(rows.withColumn(name, block_row_number), "numbered")
    return _add_offsets(
        numbered_df,
        materialize(_compute_block_offsets(numbered_df, group, lit(1)), "offsets"),
        name,
    )


def with_bounded_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    max_offset: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look at most `max_offset` rows back or ahead in the group's sort order.

    Interior rows are computed within their block. Only the rows near block boundaries, plus the
    adjacent rows they depend on, are shuffled into a group-wide window.
    """
    block_window = Window.partitionBy(*group, BLOCK_COLUMN).orderBy(*order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = row_number().over(block_window)
    margin_df = rows.withColumn(
        "_margin", least(position, count("*").over(full_block_window) - position + 1)
    )

    margin = col("_margin")
    interior_df = margin_df.withColumns(build_columns(block_window)).filter(
        margin > max_offset
    )
    group_window = Window.partitionBy(*group).orderBy(*order)
    boundary_df = (
        margin_df.filter(margin <= 2 * max_offset)
        .withColumns(build_columns(group_window))
        .filter(margin <= max_offset)
    )
    return interior_df.unionByName(boundary_df).drop("_margin")


def _compute_block_offsets(
    rows: DataFrame, group: Sequence[str], amount: Column | str
) -> DataFrame:
    """Return each block's `_offset`, the sum of `amount` over preceding blocks. Omit null and zero offsets."""
    preceding_blocks = _preceding_rows(Window.partitionBy(*group).orderBy(BLOCK_COLUMN))
    return (
        rows.groupBy(*group, BLOCK_COLUMN)
        .agg(F.sum(amount).alias("_offset"))
        .withColumn("_offset", F.sum("_offset").over(preceding_blocks))
        .filter(col("_offset") != 0)
    )


def _add_offsets(rows: DataFrame, offsets: DataFrame, name: str) -> DataFrame:
    joined_df = rows.join(offsets, offsets.columns[:-1], "left")
    return joined_df.withColumn(name, col(name) + coalesce("_offset", lit(0))).drop(
        "_offset"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
