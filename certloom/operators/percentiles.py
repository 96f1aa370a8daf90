"""Exact percentiles for groups of any size.

Spark's `percentile` holds all of a group's values in one task's memory, so it is used only for small
groups. For large groups, a fine-grained histogram identifies the one or two buckets that contain
the target ranks, and only those buckets are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, log1p, percentile, signum

from certloom.operators.blocks import get_block_rows
from certloom.operators.joins import join_facts
from certloom.sinks.scratch import checkpoint

# Buckets are log-scaled: each spans about 0.1% of the magnitude of its values.
_BUCKETS_PER_LOG_UNIT = 1000


def exact_percentile(
    df: DataFrame, group: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    """Return each group's `count` and linearly interpolated `percentile`. Values must be finite."""
    group_counts = df.groupBy(*group).count()
    large_groups = checkpoint(
        group_counts.filter(col("count") > get_block_rows(df.sparkSession))
    )
    if large_groups.isEmpty():
        return _percentile_in_memory(df, group, value_col, quantile)
    joined_df = join_facts(df, large_groups, group, "left", salt_by=df.columns)
    is_large = col("count").isNotNull()
    small_group_percentiles = _percentile_in_memory(
        joined_df.filter(~is_large), group, value_col, quantile
    )
    return small_group_percentiles.union(
        _percentile_by_buckets(joined_df.filter(is_large), group, value_col, quantile)
    )


def _percentile_in_memory(
    df: DataFrame, group: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    return df.groupBy(*group).agg(
        count("*").alias("count"), percentile(value_col, quantile).alias("percentile")
    )


def _percentile_by_buckets(
    df: DataFrame, group: Sequence[str], value_col: str, quantile: float
) -> DataFrame:
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = df.groupBy(*group, bucket.alias("band"), value_col).agg(
        count("*").alias("copies")
    )

    target_rank = (col("count") - 1) * quantile
    lower_rank = floor(target_rank)
    upper_rank = ceil(target_rank)
    first_rank = col("first_rank")
    contains_target_rank = (first_rank <= upper_rank) & (
        first_rank + col("copies") > lower_rank
    )

    group_window = Window.partitionBy(*group)
    target_buckets = (
        value_counts.groupBy(*group, "band")
        .agg(F.sum("copies").alias("copies"))
        .withColumn(
            "first_rank",
            F.sum("copies").over(group_window.orderBy("band")) - col("copies"),
        )
        .withColumn("count", F.sum("copies").over(group_window))
        .filter(contains_target_rank)
        .drop("copies")
    )
    bucket_window = Window.partitionBy(*group, "band").orderBy(value_col)
    lower_value = F.min(value_col)
    upper_value = F.max(value_col)
    return (
        value_counts.join(target_buckets.hint("merge"), [*group, "band"])
        .withColumn(
            "first_rank",
            first_rank + F.sum("copies").over(bucket_window) - col("copies"),
        )
        .filter(contains_target_rank)
        .groupBy(*group, "count")
        .agg(
            (
                lower_value + (upper_value - lower_value) * (target_rank - lower_rank)
            ).alias("percentile")
        )
    )
