"""Track roadmap commitments across snapshots: how often and how far they slipped, and when they were met."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, last, max_by, min_by, when

from certloom.functions.cells import has_status
from certloom.functions.quarters import parse_quarter, format_quarter
from certloom.model import COMPLIANT, ITEM_KEYS, ON_ROADMAP
from certloom.operators.snapshots import item_states
from certloom.sources.tables import read_table


def roadmap_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slippage metrics for every item that has ever had a committed quarter."""
    return track_commitments(read_table(spark, data_dir, "inventory_records"))


def committed_quarter() -> Column:
    """Return a record's committed quarter as a number, or null unless it is On Roadmap with a valid quarter."""
    return when(has_status(ON_ROADMAP), parse_quarter("roadmap_quarter"))


def track_commitments(records: DataFrame) -> DataFrame:
    """Return one row per committed item. A slip is a commitment to a later quarter than the previous commitment."""
    preceding_window = (
        Window.partitionBy(*ITEM_KEYS)
        .orderBy("snapshot_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quarter = col("quarter")
    previous_quarter = col("quarter_before")
    commitment_ts = when(quarter.isNotNull(), col("snapshot_ts"))
    state_columns = {"quarter": committed_quarter(), "is_met": has_status(COMPLIANT)}
    return (
        item_states(records.withColumns(state_columns), list(state_columns))
        .filter(quarter.isNotNull() | col("is_met"))
        .withColumn(
            "quarter_before", last(quarter, ignorenulls=True).over(preceding_window)
        )
        .filter(quarter.isNotNull() | previous_quarter.isNotNull())
        .groupBy(*ITEM_KEYS)
        .agg(
            F.min(commitment_ts).alias("promised_at"),
            min_by(quarter, commitment_ts).alias("first"),
            max_by(quarter, commitment_ts).alias("last"),
            count_if(quarter > previous_quarter).alias("slips"),
            F.min(when(col("is_met"), col("snapshot_ts"))).alias("achieved_at"),
        )
        .select(
            *ITEM_KEYS,
            "promised_at",
            format_quarter("first").alias("first_quarter"),
            format_quarter("last").alias("last_quarter"),
            "slips",
            (col("last") - col("first")).alias("net_quarters"),
            "achieved_at",
        )
    )
