"""Preview a feed's output without storing or sending anything."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, row_number, sort_array, struct

from certloom.functions.numbers import ceil_div
from certloom.functions.times import format_iso_timestamp, snapshot_name
from certloom.model import FIELDS, SNAPSHOT_KEYS
from certloom.operators.envelopes import BATCH_SIZE, build_record_event
from certloom.operators.profile import DISTRIBUTIONS, count_values, summarize_counts
from certloom.operators.snapshots import get_latest_records
from certloom.sources.tables import read_table

SAMPLE_RECORDS = 3
SAMPLE_EVENTS = 2


def feed_dry_run(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_records: int = SAMPLE_RECORDS,
    sample_events: int = SAMPLE_EVENTS
) -> DataFrame:
    """Preview each current inventory's feed: event and envelope counts, first records and events, and distributions."""
    records = get_latest_records(read_table(spark, data_dir, "inventory_records"))
    return preview_feeds(records, sample_records, sample_events)


def preview_feeds(
    records: DataFrame,
    sample_records: int = SAMPLE_RECORDS,
    sample_events: int = SAMPLE_EVENTS,
) -> DataFrame:
    """Return one preview row per snapshot. Each task shuffles only its first few records per snapshot."""
    sample_struct = struct(
        "place",
        struct(*FIELDS).alias("record"),
        build_record_event(format_iso_timestamp("snapshot_ts")).alias("event"),
    )
    samples = (
        records.withColumn(
            "place",
            row_number().over(Window.partitionBy(*SNAPSHOT_KEYS).orderBy("row_idx")),
        )
        .filter(col("place") <= max(sample_records, sample_events, 1))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(sort_array(collect_list(sample_struct)).alias("head"))
    )
    counts = count_values(records, SNAPSHOT_KEYS, list(DISTRIBUTIONS.values()))
    summaries = summarize_counts(counts, SNAPSHOT_KEYS, unique=()).withColumnRenamed(
        "total_records", "events"
    )
    return summaries.join(samples, list(SNAPSHOT_KEYS)).select(
        *SNAPSHOT_KEYS,
        snapshot_name("snapshot_ts").alias("snapshot_name"),
        "events",
        ceil_div("events", BATCH_SIZE).alias("envelopes"),
        F.slice("head.record", 1, sample_records).alias("sample_records"),
        F.slice("head.event", 1, sample_events).alias("sample_events"),
        *DISTRIBUTIONS,
    )
