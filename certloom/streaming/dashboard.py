"""Streaming dashboard metrics, updated as executions and log lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    max_by,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from certloom.functions.log_lines import (
    extract_events_sent,
    extract_events_total,
    extract_records_generated,
)
from certloom.functions.numbers import is_finite
from certloom.functions.times import MINUTE, add_seconds
from certloom.operators.executions import (
    ERROR,
    FUNCTION_MINUTE_KEYS,
    LONG_PROCESSING_TIME,
    DURATION_QUANTILE,
    has_execution_status,
    deduplicate_executions,
    outcome_counts,
    aggregate_by_minute,
    aggregate_by_trailing_window,
    get_timed_executions,
    with_rates,
)
from certloom.sinks.folders import OutputFolder
from certloom.streaming.arrivals import REPLAY, Intake, run_from_tables
from certloom.streaming.batches import CATCH_UP, Pace, append_stream, upsert_stream

WATERMARK_DELAY = 10 * MINUTE
WINDOW_KEY = ("function_name", "window_end")
GAUGE_KEY = ("function_name", "metric")


def stream_execution_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Stream execution counts and durations per function and minute. Late arrivals are counted separately."""
    output = OutputFolder(spark, output_dir)
    run_from_tables(keep_execution_counts, data_dir, ["function_runs"], output, intake)
    return output.read("minutes", key=FUNCTION_MINUTE_KEYS)


def stream_success_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Stream the success rate, colour band and error rate over a trailing five-minute window."""
    output = OutputFolder(spark, output_dir)
    run_from_tables(keep_success_rate, data_dir, ["function_runs"], output, intake)
    return output.read("windows", key=WINDOW_KEY)


def stream_duration_p95(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Stream the 95th-percentile processing time per function and minute."""
    output = OutputFolder(spark, output_dir)
    run_from_tables(keep_duration_p95, data_dir, ["function_runs"], output, intake)
    return output.read("minutes", key=FUNCTION_MINUTE_KEYS)


def stream_log_gauges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    intake: Intake = REPLAY,
) -> DataFrame:
    """Stream each function's latest counts of records processed and events sent, parsed from its logs."""
    output = OutputFolder(spark, output_dir)
    run_from_tables(keep_log_gauges, data_dir, ["run_logs"], output, intake)
    return output.read("gauges", key=GAUGE_KEY)


def keep_execution_counts(
    runs: DataFrame, output: OutputFolder, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Maintain the `minutes` table, and append late executions to `executions` in the `late` subfolder.

    Lateness depends only on an execution's own event and arrival timestamps, never on other rows.
    """
    is_late = col("received_at") > add_seconds("ts", WATERMARK_DELAY)
    duration = when(~is_late & is_finite("duration_ms"), col("duration_ms"))
    minute_stats = aggregate_by_minute(
        deduplicate_executions(runs, "status", "duration_ms", "received_at"),
        count_if(~is_late).alias("executions"),
        count_if(~is_late & has_execution_status(ERROR)).alias("errors"),
        count_if(is_late).alias("late_executions"),
        avg(duration).alias("avg_ms"),
        F.max(duration).alias("max_ms"),
    )
    late_executions = runs.filter(is_late).dropDuplicates(["execution_id", "ts"])
    return [
        upsert_stream(minute_stats, output, "minutes", FUNCTION_MINUTE_KEYS, pace),
        append_stream(late_executions, output.subfolder("late"), "executions", pace),
    ]


def keep_success_rate(
    runs: DataFrame, output: OutputFolder, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Maintain the `windows` table. A late execution updates all five sliding windows that contain it."""
    windows = aggregate_by_trailing_window(
        deduplicate_executions(runs, "status"), "ts", *outcome_counts()
    )
    return [
        upsert_stream(
            with_rates(windows).drop("errors"), output, "windows", WINDOW_KEY, pace
        )
    ]


def keep_duration_p95(
    runs: DataFrame, output: OutputFolder, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Maintain the `minutes` table. Per-minute state is a bounded sketch (0.1% rank error), not raw durations."""
    p95 = percentile_approx("duration_ms", DURATION_QUANTILE, accuracy=1000)
    minute_stats = aggregate_by_minute(
        get_timed_executions(runs), count("*").alias("timed_runs"), p95.alias("p95_ms")
    )
    flagged_stats = minute_stats.withColumn(
        "breaching", col("p95_ms") > LONG_PROCESSING_TIME.threshold
    )
    return [upsert_stream(flagged_stats, output, "minutes", FUNCTION_MINUTE_KEYS, pace)]


def keep_log_gauges(
    logs: DataFrame, output: OutputFolder, pace: Pace = CATCH_UP
) -> list[StreamingQuery]:
    """Maintain the `gauges` table. Readings are ordered by event time, so late data never replaces a newer value."""
    metrics = {
        "records_processed": extract_records_generated("message"),
        "events_sent": extract_events_sent("message"),
        "events_total": extract_events_total("message"),
    }
    gauges = (
        logs.withColumns(metrics)
        .dropna("all", subset=list(metrics))
        .select("log_id", "function_name", "ts", *metrics)
        .dropDuplicates(["log_id", "ts"])
        .unpivot(["log_id", "function_name", "ts"], list(metrics), "metric", "value")
        .filter(col("value").isNotNull())
        .groupBy(*GAUGE_KEY)
        .agg(
            count("*").alias("readings"),
            max_by("value", struct("ts", "log_id")).alias("latest_value"),
            F.max("ts").alias("read_at"),
        )
    )
    return [upsert_stream(gauges, output, "gauges", GAUGE_KEY, pace)]
