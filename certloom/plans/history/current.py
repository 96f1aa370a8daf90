"""Maintain a table of each item's latest status through incremental upserts.

The merge keeps the latest snapshot's values, the earliest `first_seen` and the latest `last_seen`, so loads
are idempotent and may arrive out of order. A load rewrites only the inventories it has snapshots for.

    items/         the items of the rewritten inventories
    inventories/   each inventory's latest snapshot time, and the load that last wrote its items (`written_in`)
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, greatest, lit, max_by, struct

from certloom.model import FIELDS, ITEM_KEYS
from certloom.operators.joins import join_facts
from certloom.operators.periods import split_by_time
from certloom.operators.snapshots import ITEM_STATE
from certloom.operators.tuning import run_concurrently
from certloom.sinks.folders import OutputFolder
from certloom.sources.tables import read_table

INVENTORY_SCHEMA = "inventory_id bigint, newest_ts timestamp, written_in string"
OBSERVATION_COLUMNS = (*ITEM_KEYS, *ITEM_STATE, "row_idx", "first_seen", "last_seen")


def current_status_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Upsert all snapshots into the stored table and return it.

    The latest period is loaded first so the table is usable immediately; older periods are backfilled in order.
    """
    *older_batches, latest_batch = split_by_time(
        read_table(spark, data_dir, "inventory_records"), "snapshot_ts", loads
    )
    store = OutputFolder(spark, output_dir)
    for records in (latest_batch, *older_batches):
        merge_snapshots(records, store)
    return read_current(store)


def merge_snapshots(records: DataFrame, store: OutputFolder) -> None:
    """Upsert the items in the given snapshots. Stored items absent from these snapshots are retained."""
    snapshot_ts = col("snapshot_ts")
    observations = (
        records.fillna("", subset=FIELDS)
        .withColumns({"first_seen": snapshot_ts, "last_seen": snapshot_ts})
        .select(*OBSERVATION_COLUMNS)
    )
    incoming_inventories = records.groupBy("inventory_id").agg(
        F.max(snapshot_ts).alias("arriving_ts")
    )

    with store.publish(updating=True) as load:
        affected_inventories = incoming_inventories.join(
            _stored_inventories(store),
            "inventory_id",
            "full" if load.replaces else "left",
        )
        if store.loads():
            observations = observations.unionByName(
                _stored_items(store, affected_inventories).select(*OBSERVATION_COLUMNS)
            )
        inventories = affected_inventories.select(
            "inventory_id", greatest("arriving_ts", "newest_ts").alias("newest_ts")
        )
        run_concurrently(
            store.spark,
            lambda: load.write(
                "items",
                _merge_observations(observations).withColumn(
                    "written_in", lit(load.name)
                ),
            ),
            lambda: load.write(
                "inventories", inventories.withColumn("written_in", lit(load.name))
            ),
        )


def read_current(store: OutputFolder) -> DataFrame:
    """Read the stored items. An item is `active` if it appears in its inventory's latest snapshot."""
    is_active = (col("last_seen") == col("newest_ts")).alias("active")
    items = _stored_items(store, _stored_inventories(store))
    return items.select(*ITEM_KEYS, *ITEM_STATE, "first_seen", "last_seen", is_active)


def _merge_observations(observations: DataFrame) -> DataFrame:
    """Return one row per item with its latest values, breaking ties by the lowest `row_idx`."""
    sort_key = struct("last_seen", bitwise_not("row_idx"))
    return (
        observations.groupBy(*ITEM_KEYS)
        .agg(
            max_by(struct(*ITEM_STATE, "row_idx"), sort_key).alias("winner"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select(*ITEM_KEYS, "winner.*", "first_seen", "last_seen")
    )


def _stored_inventories(store: OutputFolder) -> DataFrame:
    return store.read("inventories", INVENTORY_SCHEMA, key=["inventory_id"])


def _stored_items(store: OutputFolder, inventories: DataFrame) -> DataFrame:
    """Read the most recently written items of the given inventories, joined to their inventory rows."""
    return join_facts(
        store.read("items"),
        inventories,
        ["inventory_id", "written_in"],
        salt_by=ITEM_KEYS,
    )
