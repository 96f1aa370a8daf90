"""Inventory history: snapshot ordering and per-item deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lead, min_by, row_number

from certloom.model import FIELDS, ITEM_KEYS, SNAPSHOT_KEYS
from certloom.operators.joins import join_facts

ITEM_STATE = ("compliance_status", "roadmap_quarter", "notes")


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the records of each inventory's latest snapshot."""
    return join_snapshots(
        records,
        records.groupBy("inventory_id").agg(F.max("snapshot_ts").alias("snapshot_ts")),
    )


def snapshot_calendar(records: DataFrame, *calendar_cols: str) -> DataFrame:
    """Return one row per snapshot with the requested columns: `previous_ts`, `next_ts` or `age` (0 for the latest)."""
    window = Window.partitionBy("inventory_id").orderBy("snapshot_ts")
    snapshot_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    expressions = {
        "previous_ts": lag("snapshot_ts").over(window),
        "next_ts": lead("snapshot_ts").over(window),
        "age": snapshot_count - row_number().over(window),
    }
    return (
        records.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumns({name: expressions[name] for name in calendar_cols})
    )


def join_snapshots(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Inner-join records to the per-snapshot attributes in `snapshots`."""
    return join_facts(records, snapshots, SNAPSHOT_KEYS)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key within a snapshot, keeping the lowest row_idx, its `value_cols` and a count of `copies`.

    Uses an aggregate instead of a window, so heavily duplicated keys are reduced before the shuffle.
    If the values are numeric or boolean rather than strings, Spark also avoids a sort.
    """
    first_values = (min_by(name, "row_idx").alias(name) for name in value_cols)
    return df.groupBy(*keys).agg(
        F.min("row_idx").alias("row_idx"), *first_values, count("*").alias("copies")
    )


def item_states(
    records: DataFrame, value_cols: Sequence[str], calendar: DataFrame | None = None
) -> DataFrame:
    """Return one row per item and snapshot, from the record with the lowest row_idx. Null strings become ''.

    If a calendar is given, keep only its snapshots and add its columns.
    """
    calendar_cols = []
    if calendar is not None:
        records = join_snapshots(records, calendar)
        calendar_cols = [name for name in calendar.columns if name not in SNAPSHOT_KEYS]
    return deduplicate_by_key(
        records.fillna("", subset=FIELDS),
        [*ITEM_KEYS, "snapshot_ts", *calendar_cols],
        value_cols,
    )
