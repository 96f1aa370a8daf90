"""Reconcile snapshots with the collector's responses.

A record is *sent* if any attempt returned HTTP 200, *failed* if it has only unsuccessful attempts, and
*untried* if it has none. Attempts are first aggregated to one row per record, so all join keys are
unique on both sides and cannot be skewed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from certloom.functions.log_lines import TRANSMISSION_COMPLETE_TEMPLATE
from certloom.functions.numbers import sum_where
from certloom.model import HTTP_OK, RECORD_KEYS, SNAPSHOT_KEYS
from certloom.operators.blocks import with_row_number, with_block
from certloom.operators.envelopes import BATCH_SIZE, batch_number
from certloom.operators.snapshots import join_snapshots
from certloom.sinks.folders import OutputFolder
from certloom.sinks.scratch import materialize
from certloom.sources.tables import SCHEMAS, read_tables

# Maps each non-delivery reason to its queue.
QUEUES = {"untried": "resend", "refused": "dead_letter"}


def delivery_batch_accounting(
    spark: SparkSession, data_dir: str, *, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count sent, failed and untried events for each batch of every started feed."""
    return count_batch_outcomes(
        *read_tables(spark, data_dir, "inventory_records", "delivery_attempts"),
        batch_size,
    )


def delivery_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered records, duplicate deliveries and unmatched attempts per snapshot."""
    return reconcile_runs(
        *read_tables(spark, data_dir, "inventory_records", "delivery_attempts")
    )


def undelivered_record_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route undelivered records to the resend or dead-letter queue, and return them."""
    undelivered = undelivered_records(
        *read_tables(spark, data_dir, "inventory_records", "delivery_attempts")
    )
    undelivered = materialize(undelivered, "undelivered")
    enqueue_records(undelivered, OutputFolder(spark, output_dir))
    delivery_cols = ("reason", "attempts", "last_attempted_at", "last_http_status")
    return undelivered.select(
        *RECORD_KEYS, "product", "certification", "compliance_status", *delivery_cols
    )


def aggregate_record_outcomes(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts, then compute each record's `attempts` and `accepted` counts and its latest attempt."""
    return (
        attempts.distinct()
        .groupBy(*RECORD_KEYS)
        .agg(
            count("*").alias("attempts"),
            count_if(col("http_status") == HTTP_OK).alias("accepted"),
            F.max("attempted_at").alias("last_attempted_at"),
            max_by("http_status", struct("attempted_at", "attempt_id")).alias(
                "last_http_status"
            ),
        )
    )


def count_batch_outcomes(
    records: DataFrame, attempts: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split each started feed into batches in record order, and count the outcomes per batch."""
    started_records = _started_feed_records(records.select(*RECORD_KEYS), attempts)
    return (
        with_row_number(
            with_block(started_records), SNAPSHOT_KEYS, ["row_idx"], "record_no"
        )
        .join(aggregate_record_outcomes(attempts), list(RECORD_KEYS), "left")
        .groupBy(
            *SNAPSHOT_KEYS, batch_number("record_no", batch_size).alias("batch_no")
        )
        .agg(count("*").alias("events"), *_outcome_counts(lit(True)))
    )


def reconcile_runs(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Reconcile records with attempts, returning one row of totals per snapshot in either table."""
    has_record = col("is_known").isNotNull()
    sent_count = col("sent")
    return (
        records.select(*RECORD_KEYS, lit(True).alias("is_known"))
        .join(aggregate_record_outcomes(attempts), list(RECORD_KEYS), "full")
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count_if(has_record).alias("records"),
            *_outcome_counts(has_record),
            count_if(has_record & (col("accepted") > 1)).alias("sent_twice"),
            F.sum(coalesce("attempts", lit(0))).alias("attempts"),
            sum_where(~has_record, "attempts").alias("stray_attempts"),
        )
        .withColumn("complete", (sent_count > 0) & (sent_count == col("records")))
        .withColumn(
            "message",
            format_string(TRANSMISSION_COMPLETE_TEMPLATE, sent_count, "failed"),
        )
    )


def undelivered_records(records: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the never-accepted records of started feeds, with all columns, the `reason` and the latest attempt."""
    return (
        _started_feed_records(records, attempts)
        .join(aggregate_record_outcomes(attempts), list(RECORD_KEYS), "left")
        .fillna(0, subset=["attempts", "accepted"])
        .filter(col("accepted") == 0)
        .withColumn(
            "reason", when(col("attempts") == 0, "untried").otherwise("refused")
        )
        .drop("accepted")
    )


def enqueue_records(undelivered: DataFrame, output: OutputFolder) -> None:
    """Append `undelivered_records` output to the queue for each reason, skipping records already in that queue."""
    with output.publish() as load:
        for reason, queue in QUEUES.items():
            queued = output.read(queue, undelivered.schema)
            load.write(
                queue,
                undelivered.filter(col("reason") == reason).join(
                    queued, list(RECORD_KEYS), "left_anti"
                ),
            )


def queued_records(
    queues: OutputFolder, attempts: DataFrame, dead_letters: bool = False
) -> DataFrame:
    """Read the resend queue, and optionally the dead-letter queue, excluding records that have since been delivered."""
    if not queues.paths(QUEUES["untried"]):
        raise FileNotFoundError(f"No queues have been published in {queues.path}")
    records = queues.read(QUEUES["untried"], SCHEMAS["inventory_records"])
    if dead_letters:
        # A record that was initially untried and later rejected appears in both queues.
        records = records.union(
            queues.read(QUEUES["refused"], records.schema)
        ).dropDuplicates(list(RECORD_KEYS))
    return records.join(
        attempts.filter(col("http_status") == HTTP_OK), list(RECORD_KEYS), "left_anti"
    )


def _started_feed_records(records: DataFrame, attempts: DataFrame) -> DataFrame:
    return join_snapshots(records, attempts.select(*SNAPSHOT_KEYS).distinct())


def _outcome_counts(row_filter: Column) -> list[Column]:
    accepted = col("accepted")
    outcomes = {
        "sent": accepted > 0,
        "failed": accepted == 0,
        "untried": accepted.isNull(),
    }
    return [
        count_if(row_filter & condition).alias(name)
        for name, condition in outcomes.items()
    ]
