"""Build the events sent to the collector and the envelopes that wrap them.

An envelope is (time, index, source, sourcetype, event), where index, source and sourcetype are routing fields.
Event timestamps come from the run, never the wall clock, so rebuilding a feed produces byte-identical output.

Jobs store envelopes as JSON lines. Each line starts with the IDs of its contents, which makes it unique.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    unix_seconds,
)

from certloom.functions.numbers import ceil_div
from certloom.functions.text import to_column, default_if_blank
from certloom.functions.times import format_iso_timestamp
from certloom.model import FIELDS
from certloom.operators.profile import distributions_as_maps

BATCH_SIZE = 100
SOURCE_SYSTEM = "sheet_integration"
DEFAULT_ROUTE = {
    "index": "product_compliance",
    "source": SOURCE_SYSTEM,
    "sourcetype": "compliance_data",
}
ENVELOPE_COLUMNS = ("time", *DEFAULT_ROUTE, "event")
SUMMARY_TYPE = "compliance_summary"
LOG_TYPE = "processing_log"


def build_envelope(
    event_time: Column | str, event: Column | str, **overrides: Column
) -> list[Column]:
    """Build the five envelope columns. Missing or blank routing fields fall back to their defaults."""
    route_cols = (
        (
            default_if_blank(overrides[field], default)
            if field in overrides
            else lit(default)
        ).alias(field)
        for field, default in DEFAULT_ROUTE.items()
    )
    return [
        unix_seconds(event_time).alias("time"),
        *route_cols,
        to_column(event).alias("event"),
    ]


def get_route_overrides() -> dict[str, Column]:
    """Return the routing override columns for rows joined with `feed_settings`."""
    return {field: col(f"event_{field}") for field in DEFAULT_ROUTE}


def build_record_event(
    processed_at: Column | str, source_system: str = SOURCE_SYSTEM
) -> Column:
    """Build an event from a record's eleven fields, run time (from `format_iso_timestamp`) and source system."""
    return struct(
        *(
            col(name).alias("additional_information" if name == "notes" else name)
            for name in FIELDS
        ),
        to_column(processed_at).alias("processing_timestamp"),
        lit(source_system).alias("source_system"),
    )


def build_summary_envelope(
    event_time: Column | str, **overrides: Column
) -> list[Column]:
    """Build a feed's summary envelope from the columns produced by `operators.profile`."""
    metrics = struct(
        "total_records",
        "roadmap_items",
        *distributions_as_maps(),
        "unique_certifications",
        "unique_products",
    )
    event = struct(
        lit(SUMMARY_TYPE).alias("event_type"),
        format_iso_timestamp(event_time).alias("processing_timestamp"),
        metrics.alias("metrics"),
    )
    return build_envelope(
        event_time, event, **{**overrides, "sourcetype": lit(SUMMARY_TYPE)}
    )


def build_log_envelope(
    event_time: Column | str, level: Column | str, message: Column | str
) -> list[Column]:
    """Build the envelope for a log entry. A null level defaults to info."""
    event = struct(
        lit(LOG_TYPE).alias("event_type"),
        coalesce(level, lit("info")).alias("level"),
        to_column(message).alias("message"),
        format_iso_timestamp(event_time).alias("timestamp"),
        lit(SOURCE_SYSTEM).alias("source_system"),
    )
    return build_envelope(event_time, event, sourcetype=lit(LOG_TYPE))


def batch_number(record_no: Column | str, batch_size: int = BATCH_SIZE) -> Column:
    """Return the 1-based batch number for a 1-based record number."""
    return ceil_div(record_no, batch_size)


def batch_events(
    records: DataFrame,
    group: Sequence[str],
    event: Column,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Batch events by `record_no` into (group, batch_no, events, row_indices). Only a group's last batch may be partial."""
    sorted_events = sort_array(collect_list(struct("record_no", "event")))["event"]
    return (
        records.withColumn("event", event)
        .groupBy(*group, batch_number("record_no", batch_size).alias("batch_no"))
        .agg(
            sorted_events.alias("events"),
            sort_array(collect_list("row_idx")).alias("row_indices"),
        )
    )
