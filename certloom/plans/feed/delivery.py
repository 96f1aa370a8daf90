"""Post envelopes to the collector from the executors, and persist every response.

A snapshot's feed consists of a start log line, its records, its summary, and a closing log line with the
accepted record count. Envelopes are posted in chunks, and each chunk's responses are published before the
next starts. A run sends only what has not been accepted yet, so a restart replays at most one chunk.
Delivery is at-least-once: a resent envelope keeps its idempotency key, including on Spark task retries.

    answers/             one response per posted envelope
    delivery_attempts/   the same responses per snapshot record, as read by the accounting jobs
    dry_run/envelopes/   without a collector: the envelopes that would have been posted, compressed
"""

import json
import os
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    format_string,
    from_json,
    lit,
    overlay,
    rtrim,
    sha2,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from certloom.functions.json_text import to_json_string
from certloom.functions.log_lines import (
    TRANSMISSION_COMPLETE_TEMPLATE,
    TRANSMISSION_STARTED_MESSAGE,
)
from certloom.model import HTTP_OK, RECORD_KEYS, SNAPSHOT_KEYS
from certloom.operators.envelopes import (
    BATCH_SIZE,
    DEFAULT_ROUTE,
    ENVELOPE_COLUMNS,
    build_log_envelope,
)
from certloom.plans.feed.accounting import queued_records, aggregate_record_outcomes
from certloom.plans.feed.events import (
    batch_envelopes,
    record_envelopes,
    summary_envelopes,
)
from certloom.sinks.folders import OutputFolder, envelope_writer
from certloom.sinks.remote import Collector, CollectorUnreachable, HttpCollector
from certloom.sinks.scratch import materialize, materialize_in_chunks
from certloom.sources.tables import SCHEMAS, read_tables

AUTHORIZATION_VARIABLE = "CERTLOOM_COLLECTOR_AUTHORIZATION"
RESPONSE_FIELDS = (
    StructField("attempted_at", TimestampType()),
    StructField("http_status", IntegerType()),
)

# The kinds of envelope in a feed, in the order they are posted.
REQUEST_KINDS = ("start", "batch", "record", "summary", "closing")

# The output subdirectories that jobs write envelopes to.
OUTBOXES = ("envelopes", "outbox", "record_events", "summary_events", "log_events")
STORED_ENVELOPE_SCHEMA = (
    "time bigint, index string, source string, sourcetype string, event variant"
)
# The key fields prepended to a stored envelope that contains one or more snapshot records.
RECORD_KEYS_SCHEMA = "inventory_id bigint, snapshot_ts timestamp, row_idx bigint, row_indices array<bigint>"


@dataclass(frozen=True)
class DeliveryOptions:
    """Options for posting envelopes.

    senders: number of concurrent sender tasks. Each pauses after every 100 events and posts its feeds in order.
    envelopes_per_step: number of envelopes to post before persisting their responses.
    """

    senders: int = 4
    envelopes_per_step: int = 10_000


DEFAULT_DELIVERY_OPTIONS = DeliveryOptions()


def collector_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    posting: DeliveryOptions = DEFAULT_DELIVERY_OPTIONS,
    *,
    collector_url: str | None = None,
    per_record: bool = False,
) -> DataFrame:
    """Post every snapshot's feed and return all responses so far. Without a URL, do a dry run with null responses.

    Records are sent in batches of 100, or individually with one response each if `per_record` is set.
    The Authorization header is read from CERTLOOM_COLLECTOR_AUTHORIZATION.
    """
    records, settings = read_tables(
        spark, data_dir, "inventory_records", "feed_settings"
    )
    summaries = materialize(summary_envelopes(records, settings), "summaries")
    requests = build_record_requests(records, settings, per_record)
    collector = open_collector(collector_url)
    output = OutputFolder(spark, output_dir)
    return deliver_feeds(
        requests, summaries, collector, output, posting, 1 if per_record else BATCH_SIZE
    )


def outbox_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    posting: DeliveryOptions = DEFAULT_DELIVERY_OPTIONS,
    *,
    collector_url: str | None = None,
) -> DataFrame:
    """Post the envelopes that another job wrote to its output directory, `data_dir`.

    See `collector_delivery` for options and responses. Snapshot records are also logged in `delivery_attempts`.
    """
    outbox = OutputFolder(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    return deliver_outbox(outbox, open_collector(collector_url), output, posting)


def queued_record_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    posting: DeliveryOptions = DEFAULT_DELIVERY_OPTIONS,
    *,
    queue_dir: str,
    collector_url: str | None = None,
    dead_letters: bool = False,
) -> DataFrame:
    """Post the untried records that `undelivered_record_replay` queued in `queue_dir`, one per request.

    If `dead_letters` is set, rejected records are retried too. Records already accepted according to the
    `delivery_attempts` table are skipped. See `collector_delivery` for options and responses.
    """
    settings, attempts = read_tables(
        spark, data_dir, "feed_settings", "delivery_attempts"
    )
    records = queued_records(OutputFolder(spark, queue_dir), attempts, dead_letters)
    requests = build_record_requests(records, settings, per_record=True)
    collector = open_collector(collector_url)
    output = OutputFolder(spark, output_dir)
    return _deliver(
        requests, [*SNAPSHOT_KEYS, "position"], collector, output, posting
    ).drop("key", "row_indices")


def open_collector(url: str | None) -> Collector | None:
    """Create an HTTP collector client, or return None if no URL is given."""
    return HttpCollector(url, os.environ[AUTHORIZATION_VARIABLE]) if url else None


def build_record_requests(
    records: DataFrame, settings: DataFrame, per_record: bool = False
) -> DataFrame:
    """Build the requests for these records. A request's `position` is its row_idx or its batch number."""
    if per_record:
        return _build_requests(
            record_envelopes(records, settings),
            "record",
            col("row_idx"),
            array("row_idx"),
        )
    return _build_requests(
        batch_envelopes(records, settings), "batch", col("batch_no"), col("row_indices")
    )


def deliver_feeds(
    requests: DataFrame,
    summaries: DataFrame,
    collector: Collector | None,
    output: OutputFolder,
    posting: DeliveryOptions = DEFAULT_DELIVERY_OPTIONS,
    batch_size: int = 1,
) -> DataFrame:
    """Test the connection and post what is pending from `build_record_requests` and materialized `summary_envelopes`.

    Returns all responses so far. Without a collector, returns one null response per envelope, marked `dry_run`.
    Dry-run files are sized using `batch_size`, the maximum number of records per request.
    """
    feeds = _build_log_requests(summaries, "start", lit(TRANSMISSION_STARTED_MESSAGE))
    feeds = feeds.union(requests).union(_build_requests(summaries, "summary"))
    if collector is None:
        feeds = feeds.union(_build_closing_requests(summaries, output))
        json_prefix = rtrim(
            to_json_string(struct(*SNAPSHOT_KEYS, "kind", "position", "row_indices")),
            lit("}"),
        )
        lines = feeds.select(concat(json_prefix, overlay("body", lit(","), 1)))
        with output.subfolder("dry_run").publish(replace=True) as load:
            envelope_writer(lines, batch_size).text(load.path("envelopes"))
        responses = _dry_run_responses(feeds)
    else:
        check_connection(collector)
        order = [
            *SNAPSHOT_KEYS,
            array_position(lit(list(REQUEST_KINDS)), col("kind")),
            "position",
        ]
        _post_in_steps(feeds, SNAPSHOT_KEYS, order, collector, output, posting)
        responses = _post_in_steps(
            _build_closing_requests(summaries, output),
            SNAPSHOT_KEYS,
            order,
            collector,
            output,
            posting,
        )
    return responses.drop("key", "row_indices")


def deliver_outbox(
    outbox: OutputFolder,
    collector: Collector | None,
    output: OutputFolder,
    posting: DeliveryOptions = DEFAULT_DELIVERY_OPTIONS,
) -> DataFrame:
    """Test the connection, post the outbox's pending envelopes, and return all responses so far."""
    paths = [path for name in OUTBOXES for path in outbox.paths(name)]
    if not paths:
        raise FileNotFoundError(f"No envelopes have been published in {outbox.path}")
    event_count = coalesce(array_size(col("event").try_cast("array<variant>")), lit(1))
    row_indices = when(
        col("inventory_id").isNotNull(),
        coalesce("row_indices", array_compact(array("row_idx"))),
    )
    envelope = from_json("value", f"{RECORD_KEYS_SCHEMA}, {STORED_ENVELOPE_SCHEMA}")
    requests = (
        outbox.spark.read.text(paths, recursiveFileLookup=True)
        .select(sha2("value", 256).alias("key"), envelope.alias("envelope"))
        .select("key", "envelope.*")
        .select(
            "key",
            "sourcetype",
            event_count.alias("events"),
            *SNAPSHOT_KEYS,
            row_indices.alias("row_indices"),
            _request_body(),
        )
    )
    return _deliver(requests, ["key"], collector, output, posting).drop(
        *SNAPSHOT_KEYS, "row_indices"
    )


def with_delivery_counts(snapshots: DataFrame, output: OutputFolder) -> DataFrame:
    """Add per-snapshot counts of `sent` records and `failed` records (attempted but never accepted)."""
    outcomes = aggregate_record_outcomes(
        output.read("delivery_attempts", SCHEMAS["delivery_attempts"])
    )
    is_sent = col("accepted") > 0
    counts = outcomes.groupBy(*SNAPSHOT_KEYS).agg(
        count_if(is_sent).alias("sent"), count_if(~is_sent).alias("failed")
    )
    return snapshots.join(counts, list(SNAPSHOT_KEYS), "left").fillna(
        0, subset=["sent", "failed"]
    )


def check_connection(collector: Collector) -> None:
    """Post a test event and fail fast if the collector does not accept it."""
    now = datetime.now(timezone.utc)
    event = {"message": "Connection test", "test": True, "timestamp": now.isoformat()}
    body = json.dumps({"time": int(now.timestamp()), **DEFAULT_ROUTE, "event": event})
    status_code = collector.post(body.encode(), f"test/{now.isoformat()}")
    if status_code != HTTP_OK:
        raise CollectorUnreachable(
            f"The collector answered the connection test with {status_code or 'nothing'}"
        )


def post_requests(requests: DataFrame, collector: Collector) -> DataFrame:
    """Post each `body` with its `key` and replace it with the response. Every evaluation posts, so write it once."""

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        events_since_pause = 0
        for batch in batches:
            timestamps, status_codes = [], []
            for key, event_count, body in zip(
                batch["key"].to_pylist(), batch["events"].to_pylist(), batch["body"]
            ):
                if events_since_pause >= BATCH_SIZE:
                    time.sleep(collector.pause_seconds)
                    events_since_pause = 0
                events_since_pause += event_count
                timestamps.append(datetime.now(timezone.utc))
                status_codes.append(collector.post(body.as_py().encode(), key))
            yield (
                batch.drop_columns("body")
                .append_column(
                    "attempted_at", pa.array(timestamps, pa.timestamp("us", "UTC"))
                )
                .append_column("http_status", pa.array(status_codes, pa.int32()))
            )

    return requests.mapInArrow(post_partition, _response_schema(requests))


def attempts_per_record(responses: DataFrame) -> DataFrame:
    """Explode responses into the `delivery_attempts` schema. Each record inherits its envelope's status."""
    attempt_id = xxhash64(*RECORD_KEYS, "attempted_at").alias("attempt_id")
    record_responses = responses.withColumn("row_idx", explode("row_indices"))
    return record_responses.select(
        attempt_id, *RECORD_KEYS, "attempted_at", "http_status"
    )


def _deliver(
    requests: DataFrame,
    order: Sequence[str],
    collector: Collector | None,
    output: OutputFolder,
    posting: DeliveryOptions,
) -> DataFrame:
    """Post requests that are not part of a feed and can therefore be assigned to any sender."""
    if collector is None:
        return _dry_run_responses(requests)
    check_connection(collector)
    return _post_in_steps(requests, order, order, collector, output, posting)


def _post_in_steps(
    requests: DataFrame,
    feed: Sequence[str],
    order: Sequence[Column | str],
    collector: Collector,
    output: OutputFolder,
    posting: DeliveryOptions,
) -> DataFrame:
    accepted = output.read("answers", "key string, http_status int").filter(
        col("http_status") == HTTP_OK
    )
    pending = requests.join(accepted, "key", "left_anti").orderBy(*order)
    for chunk in materialize_in_chunks(pending, "requests", posting.envelopes_per_step):
        partitioned_requests = chunk.repartition(
            posting.senders, *feed
        ).sortWithinPartitions(*order)
        responses = materialize(
            post_requests(partitioned_requests, collector), "answers"
        )
        with output.publish(appending=True) as load:
            for table, df in (
                ("answers", responses),
                ("delivery_attempts", attempts_per_record(responses)),
            ):
                load.write(table, output.with_absorbed(load, table, df))
    return output.read("answers", _response_schema(requests)).withColumn(
        "dry_run", lit(False)
    )


def _build_requests(
    envelopes: DataFrame,
    kind: str,
    position: Column | int = 0,
    rows: Column | None = None,
) -> DataFrame:
    position = lit(position).cast("long")
    rows = (array() if rows is None else rows).cast("array<bigint>")
    key = concat_ws(
        "/", "inventory_id", unix_micros("snapshot_ts"), lit(kind), position
    )
    columns = {
        "key": key,
        "kind": lit(kind),
        "position": position,
        "events": size(rows),
        "row_indices": rows,
    }
    return envelopes.select(
        *SNAPSHOT_KEYS,
        *(value.alias(name) for name, value in columns.items()),
        _request_body(),
    )


def _build_log_requests(
    snapshots: DataFrame, kind: str, message: Column, position: Column | int = 0
) -> DataFrame:
    envelope = build_log_envelope("snapshot_ts", lit("info"), message)
    return _build_requests(
        snapshots.select(*SNAPSHOT_KEYS, lit(position).alias("position"), *envelope),
        kind,
        col("position"),
    )


def _build_closing_requests(snapshots: DataFrame, output: OutputFolder) -> DataFrame:
    """Build closing log requests. `position` is the sent count, so a feed that has progressed gets a new one."""
    counts = with_delivery_counts(snapshots.select(*SNAPSHOT_KEYS), output)
    return _build_log_requests(
        counts,
        "closing",
        format_string(TRANSMISSION_COMPLETE_TEMPLATE, "sent", "failed"),
        col("sent"),
    )


def _dry_run_responses(requests: DataFrame) -> DataFrame:
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in RESPONSE_FIELDS
    }
    return requests.drop("body").withColumns({**null_columns, "dry_run": lit(True)})


def _response_schema(requests: DataFrame) -> StructType:
    return StructType([*requests.drop("body").schema, *RESPONSE_FIELDS])


def _request_body() -> Column:
    return to_json_string(struct(*ENVELOPE_COLUMNS)).alias("body")
