"""Track each snapshot's delivery progress as responses and retries arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from certloom.model import HTTP_OK, SNAPSHOT_KEYS
from certloom.sinks.folders import OutputFolder
from certloom.streaming.arrivals import REPLAY, Intake, run_from_tables
from certloom.streaming.batches import CATCH_UP, Pace, upsert_stream


def stream_delivery_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Stream per-snapshot counts of delivery attempts, sent records and records that are still failing."""
    output = OutputFolder(spark, output_dir)
    run_from_tables(keep_progress, data_dir, ["delivery_attempts"], output, intake)
    return output.read("progress", key=SNAPSHOT_KEYS)


def keep_progress(
    attempts: DataFrame, output: OutputFolder, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Maintain the `progress` table.

    Each attempt is exploded into up to three events: attempt made, record tried and record sent.
    Events are never retracted, so deduplicating and then counting them gives the distinct counts.
    Deduplication state is keyed by event, which spreads a large snapshot across all partitions.
    """

    def make_event(kind: str, subject: Column) -> Column:
        return struct(lit(kind).alias("kind"), subject.alias("subject"))

    sent_row_idx = when(col("http_status") == HTTP_OK, col("row_idx"))
    events = array(
        make_event("made", col("attempt_id")),
        make_event("tried", col("row_idx")),
        make_event("sent", sent_row_idx),
    )
    is_attempt, is_tried, is_sent = (
        col("kind") == kind for kind in ("made", "tried", "sent")
    )
    progress = (
        attempts.select(*SNAPSHOT_KEYS, "attempted_at", "http_status", inline(events))
        .filter(col("subject").isNotNull())
        .dropDuplicates([*SNAPSHOT_KEYS, "kind", "subject"])
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count_if(is_attempt).alias("attempts"),
            count_if(is_attempt & col("http_status").isNull()).alias("unanswered"),
            count_if(is_tried).alias("records_tried"),
            count_if(is_sent).alias("records_sent"),
            (count_if(is_tried) - count_if(is_sent)).alias("records_failing"),
            F.max("attempted_at").alias("last_attempted_at"),
        )
    )
    return [upsert_stream(progress, output, "progress", SNAPSHOT_KEYS, pace)]
