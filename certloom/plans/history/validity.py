"""Maintain each item's status history as validity periods (SCD Type 2) for point-in-time queries.

A period is a maximal run of consecutive snapshots containing the item with the same status and quarter.
It is valid from its first snapshot (inclusive) to the inventory's next snapshot after the run (exclusive).
A load rewrites only the inventories that have new snapshots.

    periods/     the periods of the rewritten inventories
    snapshots/   the processed snapshots, and the load that last wrote their inventory's periods (`written_in`)
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, max_by, struct, when

from certloom.functions.times import timestamp_literal
from certloom.model import ITEM_KEYS, SNAPSHOT_KEYS, STATUS_COLUMNS
from certloom.operators.joins import join_facts
from certloom.operators.periods import period_index
from certloom.operators.snapshots import item_states, snapshot_calendar
from certloom.operators.tuning import run_concurrently
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import checkpoint
from certloom.sources.tables import read_table

INTERVAL_COLUMNS = (*ITEM_KEYS, *STATUS_COLUMNS, "valid_from", "valid_to", "snapshots")
PROCESSED_SNAPSHOTS_SCHEMA = (
    "inventory_id bigint, snapshot_ts timestamp, written_in string"
)


def status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Update the stored history from the archive and return it. The initial build runs in `loads` increments."""
    records = read_table(spark, data_dir, "inventory_records")
    store = OutputFolder(spark, output_dir)
    if not store.loads():
        period = period_index(records, "snapshot_ts", loads)
        for load_index in range(loads - 1):
            update_history(records.filter(period <= load_index), store)
    update_history(records, store)
    return read_history(store)


def build_history(records: DataFrame) -> DataFrame:
    """Compute all validity periods from scratch."""
    return _merge_intervals(
        _snapshot_intervals(records, snapshot_calendar(records, "next_ts"))
    )


def update_history(archive: DataFrame, store: OutputFolder) -> None:
    """Incrementally apply the archive's new snapshots to the stored history; the result equals `build_history`.

    Stored periods are closed or extended without reprocessing their snapshots. An inventory is
    rebuilt only when it has a late-arriving snapshot (older than one already processed), and only
    then must the archive still contain its earlier snapshots.
    """
    with store.publish(updating=True) as load:
        resume_at = col("resume_at")
        needs_rebuild = col("rebuild")
        calendar = checkpoint(
            _plan_update(archive, store).filter(
                resume_at.isNotNull() | lit(load.replaces)
            )
        )
        intervals = _snapshot_intervals(
            archive, calendar.filter(needs_rebuild | (col("snapshot_ts") >= resume_at))
        )
        if store.loads():
            existing_periods = _stored_periods(
                store, calendar.filter(~needs_rebuild), "resume_at"
            )
            intervals = intervals.unionByName(
                existing_periods.withColumn(
                    "valid_to", coalesce("valid_to", resume_at)
                ).select(*INTERVAL_COLUMNS)
            )
        run_concurrently(
            store.spark,
            lambda: load.write(
                "periods",
                _merge_intervals(intervals).withColumn("written_in", lit(load.name)),
            ),
            lambda: load.write(
                "snapshots",
                calendar.select(*SNAPSHOT_KEYS).withColumn(
                    "written_in", lit(load.name)
                ),
            ),
        )


def read_history(store: OutputFolder) -> DataFrame:
    """Read the stored validity periods."""
    return _stored_periods(store, _processed_snapshots(store))


def get_state_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the periods valid at `as_of`, at most one per item."""
    as_of_ts = timestamp_literal(as_of)
    return history.filter(
        (col("valid_from") <= as_of_ts)
        & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
    )


def _processed_snapshots(store: OutputFolder) -> DataFrame:
    return store.read("snapshots", PROCESSED_SNAPSHOTS_SCHEMA, key=SNAPSHOT_KEYS)


def _stored_periods(
    store: OutputFolder, snapshots: DataFrame, *inventory_columns: str
) -> DataFrame:
    """Read the most recently written periods for the inventories in `snapshots`, adding `inventory_columns`."""
    join_keys = ["inventory_id", "written_in"]
    inventories = snapshots.select(*join_keys, *inventory_columns).distinct()
    return join_facts(
        store.read("periods"), inventories, join_keys, salt_by=ITEM_KEYS
    ).drop("written_in")


def _plan_update(archive: DataFrame, store: OutputFolder) -> DataFrame:
    """Build the calendar of processed and new snapshots.

    `resume_at` is each inventory's earliest new snapshot time, and `rebuild` is true if that snapshot arrived late.
    """
    is_new = col("written_in").isNull()
    snapshot_ts = col("snapshot_ts")
    inventory_window = Window.partitionBy("inventory_id")
    last_processed_ts = F.max(when(~is_new, snapshot_ts)).over(inventory_window)
    return (
        snapshot_calendar(archive)
        .join(_processed_snapshots(store), list(SNAPSHOT_KEYS), "full")
        .withColumn(
            "next_ts", lead(snapshot_ts).over(inventory_window.orderBy(snapshot_ts))
        )
        .withColumn(
            "resume_at", F.min(when(is_new, snapshot_ts)).over(inventory_window)
        )
        .withColumn(
            "rebuild", coalesce(col("resume_at") < last_processed_ts, lit(False))
        )
    )


def _snapshot_intervals(records: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one interval per item and snapshot in `calendar`, ending at the next snapshot."""
    states = item_states(
        records, STATUS_COLUMNS, calendar.select(*SNAPSHOT_KEYS, "next_ts")
    )
    return states.select(
        *ITEM_KEYS, *STATUS_COLUMNS, "snapshot_ts", "next_ts", lit(1).cast("long")
    ).toDF(*INTERVAL_COLUMNS)


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each item's adjacent intervals with the same status and quarter, and assign version numbers."""
    item_window = Window.partitionBy(*ITEM_KEYS).orderBy("valid_from")
    extends_previous = (
        lag(struct("valid_to", *STATUS_COLUMNS))
        .over(item_window)
        .eqNullSafe(struct("valid_from", *STATUS_COLUMNS))
    )
    return (
        intervals.withColumn("opens", (~extends_previous).cast("int"))
        .withColumn("version", F.sum("opens").over(item_window).cast("int"))
        .groupBy(*ITEM_KEYS, "version", *STATUS_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("snapshots").alias("snapshots"),
        )
    )
