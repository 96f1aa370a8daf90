"""Detect stale statuses on the collector's dashboard, based on the events it accepted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct, when

from certloom.model import HTTP_OK, ITEM_KEYS, RECORD_KEYS, STATUS_COLUMNS
from certloom.operators.joins import join_facts
from certloom.sources.tables import read_tables


def collector_stale_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collector's missing, withdrawn and outdated items for inventories with delivery attempts."""
    return find_stale_statuses(
        *read_tables(spark, data_dir, "inventory_records", "delivery_attempts")
    )


def find_stale_statuses(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compare each item's latest accepted record with its record in the latest snapshot.

    Ties within a snapshot are broken by the lowest `row_idx`. Both records are selected in one
    aggregation, so items with many records are partially aggregated before the shuffle.
    """
    latest_snapshots = records.groupBy("inventory_id").agg(
        F.max("snapshot_ts").alias("newest_ts")
    )
    attempted_inventories = latest_snapshots.join(
        attempts.select("inventory_id").distinct(), "inventory_id", "left_semi"
    )
    accepted_keys = (
        attempts.filter(col("http_status") == HTTP_OK).select(*RECORD_KEYS).distinct()
    )
    is_accepted = col("is_accepted").isNotNull()
    is_current = col("snapshot_ts") == col("newest_ts")

    def get_latest_status(condition: Column) -> Column:
        sort_key = when(condition, struct("snapshot_ts", bitwise_not("row_idx")))
        return max_by(
            struct("snapshot_ts", struct(*STATUS_COLUMNS).alias("standing")), sort_key
        )

    problem = (
        when(col("shown").isNull(), "missing")
        .when(col("current").isNull(), "withdrawn")
        .when(col("shown.standing") != col("current.standing"), "outdated")
    )
    return (
        join_facts(records.fillna(""), attempted_inventories, ["inventory_id"])
        .join(
            accepted_keys.withColumn("is_accepted", lit(True)),
            list(RECORD_KEYS),
            "left",
        )
        .filter(is_accepted | is_current)
        .groupBy(*ITEM_KEYS, "newest_ts")
        .agg(
            get_latest_status(is_accepted).alias("shown"),
            get_latest_status(is_current).alias("current"),
        )
        .filter(problem.isNotNull())
        .select(
            *ITEM_KEYS,
            problem.alias("problem"),
            col("shown.snapshot_ts").alias("shown_ts"),
            *_status_columns("shown"),
            "newest_ts",
            *_status_columns("current"),
        )
    )


def _status_columns(side: str) -> list[Column]:
    status, quarter = (col(side)["standing"][name] for name in STATUS_COLUMNS)
    return [status.alias(f"{side}_status"), quarter.alias(f"{side}_quarter")]
