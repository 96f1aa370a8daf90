"""Build an inventory feed's envelopes: per-record events, batched events, summaries and log events."""

from pyspark.sql import DataFrame, SparkSession

from certloom.functions.times import format_iso_timestamp
from certloom.model import RECORD_KEYS, SNAPSHOT_KEYS
from certloom.operators.blocks import with_row_number, with_block
from certloom.operators.envelopes import (
    BATCH_SIZE,
    DEFAULT_ROUTE,
    batch_events,
    build_envelope,
    get_route_overrides,
    build_log_envelope,
    build_record_event,
    build_summary_envelope,
)
from certloom.operators.joins import join_facts
from certloom.operators.profile import DISTRIBUTIONS, profile_records
from certloom.operators.tuning import spread
from certloom.sinks.folders import OutputFolder, envelopes_per_file
from certloom.sinks.scratch import checkpoint, materialize
from certloom.sources.tables import read_table, read_tables

SUMMARY_COUNTS = (
    "total_records",
    "roadmap_items",
    "unique_certifications",
    "unique_products",
)


def record_event_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one envelope per snapshot record, routed by its inventory's settings, and write them as gzipped JSON."""
    records, settings = read_tables(
        spark, data_dir, "inventory_records", "feed_settings"
    )
    envelopes = record_envelopes(spread(records, *RECORD_KEYS), settings)
    _publish(envelopes, OutputFolder(spark, output_dir), batch_size=1)
    return envelopes


def batched_event_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Batch each snapshot's events in record order, write the envelopes as gzipped JSON and return them.

    The batches are materialized so that the write and the returned DataFrame do not each repeat the shuffle.
    """
    records, settings = read_tables(
        spark, data_dir, "inventory_records", "feed_settings"
    )
    batches = batch_envelopes(records, settings, batch_size)
    envelopes = materialize(
        batches, "batches", rows_per_file=envelopes_per_file(batch_size)
    )
    _publish(envelopes, OutputFolder(spark, output_dir), batch_size)
    return envelopes.drop("row_indices")


def summary_metric_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary event that follows each snapshot's feed as JSON, and return it as top-level columns."""
    summaries = summary_envelopes(
        *read_tables(spark, data_dir, "inventory_records", "feed_settings")
    )
    summaries = checkpoint(summaries)
    with OutputFolder(spark, output_dir).publish(replace=True) as load:
        load.write_json("envelopes", summaries.drop(*SUMMARY_COUNTS, *DISTRIBUTIONS))
    return summaries.select(
        *SNAPSHOT_KEYS, "time", *DEFAULT_ROUTE, *SUMMARY_COUNTS, *DISTRIBUTIONS
    )


def processing_log_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return job log lines as events, and append those not yet forwarded to the outbox."""
    envelopes = log_envelopes(read_table(spark, data_dir, "run_logs"))
    append_to_outbox(envelopes, OutputFolder(spark, output_dir))
    return envelopes


def record_envelopes(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the key and envelope columns for each record."""
    with_settings = join_facts(records, settings, ["inventory_id"], "left")
    return with_settings.select(
        *RECORD_KEYS,
        *build_envelope(
            "snapshot_ts",
            build_record_event(format_iso_timestamp("snapshot_ts")),
            **get_route_overrides()
        )
    )


def batch_envelopes(
    records: DataFrame, settings: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return each batch's snapshot key, `batch_no`, `row_indices` and an envelope containing an array of events."""
    with_settings = join_facts(records, settings, ["inventory_id"], "left")
    numbered = with_row_number(
        with_block(with_settings), SNAPSHOT_KEYS, ["row_idx"], "record_no"
    )
    event = build_record_event(format_iso_timestamp("snapshot_ts"))
    batches = batch_events(
        numbered, [*settings.columns, "snapshot_ts"], event, batch_size
    )
    return batches.select(
        *SNAPSHOT_KEYS,
        "batch_no",
        "row_indices",
        *build_envelope("snapshot_ts", "events", **get_route_overrides())
    )


def summary_envelopes(
    records: DataFrame, settings: DataFrame, snapshots: DataFrame | None = None
) -> DataFrame:
    """Return each snapshot's profile columns and summary envelope. Pass `snapshots` to include empty snapshots."""
    profiles = profile_records(records, SNAPSHOT_KEYS, snapshots)
    with_settings = profiles.join(settings, "inventory_id", "left")
    return with_settings.select(
        *profiles.columns,
        *build_summary_envelope("snapshot_ts", **get_route_overrides())
    )


def log_envelopes(logs: DataFrame) -> DataFrame:
    """Deduplicate log lines and return the ID and envelope for each."""
    distinct_logs = logs.select("log_id", "ts", "log_level", "message").distinct()
    return distinct_logs.select(
        "log_id", *build_log_envelope("ts", "log_level", "message")
    )


def append_to_outbox(envelopes: DataFrame, output: OutputFolder) -> None:
    """Publish new log envelopes and record their IDs in the same load, so reruns are idempotent."""
    new_envelopes = envelopes.join(
        output.read("forwarded", "log_id bigint"), "log_id", "left_anti"
    )
    with output.publish() as load:
        load.write_json("outbox", load.write("forwarded", new_envelopes))


def _publish(envelopes: DataFrame, output: OutputFolder, batch_size: int) -> None:
    with output.publish(replace=True) as load:
        load.write_envelopes("envelopes", envelopes, batch_size)
